SELECT 'chartevents' AS table_name, row_id, COUNT(*)::BIGINT AS copies
FROM chartevents GROUP BY ALL HAVING COUNT(*) > 1
UNION ALL
SELECT 'labevents', row_id, COUNT(*)::BIGINT FROM labevents GROUP BY ALL HAVING COUNT(*) > 1

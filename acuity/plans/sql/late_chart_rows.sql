SELECT itemid,
  COUNT(CASE WHEN epoch(storetime) - epoch(charttime) > 6 * 3600 THEN 1 END)::BIGINT AS late_rows,
  MAX(CASE WHEN epoch(storetime) - epoch(charttime) > 6 * 3600
           THEN (epoch(storetime) - epoch(charttime)) / 3600.0 END) AS max_delay_hours,
  COUNT(*)::BIGINT AS all_rows
FROM chartevents GROUP BY itemid
HAVING COUNT(CASE WHEN epoch(storetime) - epoch(charttime) > 6 * 3600 THEN 1 END) > 0

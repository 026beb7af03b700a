WITH events AS (
  SELECT 'chartevents' AS table_name, itemid, icustay_id, charttime AS t FROM chartevents
  UNION ALL
  SELECT 'outputevents' AS table_name, itemid, icustay_id, charttime AS t FROM outputevents
  UNION ALL
  SELECT 'inputevents_cv' AS table_name, itemid, icustay_id, charttime AS t FROM inputevents_cv
  UNION ALL
  SELECT 'inputevents_mv' AS table_name, itemid, icustay_id, starttime AS t FROM inputevents_mv
  UNION ALL
  SELECT 'procedureevents_mv' AS table_name, itemid, icustay_id, starttime AS t FROM procedureevents_mv
  UNION ALL
  SELECT 'datetimeevents' AS table_name, itemid, icustay_id, charttime AS t FROM datetimeevents
), entries AS (
  SELECT itemid, label, category FROM d_items
  QUALIFY ROW_NUMBER() OVER (PARTITION BY itemid ORDER BY row_id) = 1
)
SELECT e.table_name, e.itemid, d.label, d.category, COUNT(*) AS rows, COUNT(DISTINCT e.icustay_id) AS stays,
  MIN(e.t) AS first_time, MAX(e.t) AS last_time
FROM events e LEFT JOIN entries d USING (itemid)
GROUP BY ALL

-- uses: rrt_evidence
WITH evidence AS (
  SELECT icustay_id, t, carevue_only, kind FROM rrt_evidence
  UNION ALL
  SELECT icustay_id, charttime, FALSE, 'datetime_mv' FROM datetimeevents
  WHERE itemid IN (225318, 225319, 225321, 225322, 225324)
), span AS (SELECT UNNEST(range(1, 4000))::INTEGER AS day)
SELECT s.subject_id, s.hadm_id, s.icustay_id, d.day,
  MAX((e.kind = 'chart_cv')::INTEGER) AS chart_cv, MAX((e.kind = 'chart_mv')::INTEGER) AS chart_mv,
  MAX((e.kind = 'input_mv')::INTEGER) AS input_mv, MAX((e.kind = 'datetime_mv')::INTEGER) AS datetime_mv,
  MAX((e.kind = 'procedure_mv')::INTEGER) AS procedure_mv
FROM icustays s
JOIN evidence e ON e.icustay_id = s.icustay_id AND (NOT e.carevue_only OR s.dbsource = 'carevue')
JOIN span d ON e.t BETWEEN s.intime + (d.day - 1) * INTERVAL 24 HOUR AND s.intime + d.day * INTERVAL 24 HOUR
GROUP BY ALL

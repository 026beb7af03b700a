-- uses: chart_ingest, echo_reports
WITH wc AS (
  SELECT s.icustay_id,
    AVG(CASE WHEN c.itemid = 3581 THEN c.valuenum * 0.45359237
             WHEN c.itemid = 3582 THEN c.valuenum * 0.0283495231
             ELSE c.valuenum END) AS weight_chart
  FROM icustays s JOIN chart_ingest c ON c.icustay_id = s.icustay_id
  WHERE c.itemid IN (762, 763, 3723, 3580, 226512, 3581, 3582)
    AND c.valuenum IS NOT NULL AND c.valuenum <> 0
    AND c.charttime >= s.intime - INTERVAL 1 DAY AND c.charttime <= s.intime + INTERVAL 1 DAY
  GROUP BY s.icustay_id
), we AS (
  SELECT s.icustay_id, AVG(e.weight * 0.45359237) AS weight_echo
  FROM icustays s JOIN echo_reports e ON e.hadm_id = s.hadm_id
  WHERE CAST(e.chartdate AS TIMESTAMPTZ) > s.intime - INTERVAL 7 DAY
    AND CAST(e.chartdate AS TIMESTAMPTZ) < s.intime + INTERVAL 1 DAY
  GROUP BY s.icustay_id
)
SELECT s.icustay_id, wc.weight_chart, we.weight_echo, coalesce(wc.weight_chart, we.weight_echo) AS weight
FROM icustays s LEFT JOIN wc ON wc.icustay_id = s.icustay_id LEFT JOIN we ON we.icustay_id = s.icustay_id

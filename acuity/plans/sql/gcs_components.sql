-- uses: chart_ingest
SELECT s.icustay_id, c.charttime,
  MAX(CASE WHEN c.itemid IN (454, 223901) THEN c.valuenum END) AS gcsmotor,
  MAX(CASE WHEN c.itemid = 723 AND c.value = '1.0 ET/Trach' THEN 0
           WHEN c.itemid = 223900 AND c.value = 'No Response-ETT' THEN 0
           WHEN c.itemid IN (723, 223900) THEN c.valuenum END) AS gcsverbal,
  MAX(CASE WHEN c.itemid IN (184, 220739) THEN c.valuenum END) AS gcseyes,
  CASE WHEN MAX(CASE WHEN c.itemid = 723 AND c.value = '1.0 ET/Trach' THEN 0
                     WHEN c.itemid = 223900 AND c.value = 'No Response-ETT' THEN 0
                     WHEN c.itemid IN (723, 223900) THEN c.valuenum END) = 0 THEN 1 ELSE 0 END::INTEGER AS endotrachflag
FROM icustays s
JOIN chart_ingest c ON c.icustay_id = s.icustay_id
WHERE c.charttime >= s.intime AND c.charttime <= s.intime + INTERVAL 24 HOUR
  AND c.itemid IN (454, 223901, 723, 223900, 184, 220739)
GROUP BY s.icustay_id, c.charttime

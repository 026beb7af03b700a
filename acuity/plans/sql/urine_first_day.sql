SELECT s.subject_id, s.hadm_id, s.icustay_id, SUM(o.value) AS urineoutput
FROM icustays s
JOIN outputevents o
  ON o.subject_id = s.subject_id AND o.hadm_id = s.hadm_id AND o.icustay_id = s.icustay_id
WHERE o.itemid IN (40055, 43175, 40069, 40094, 40715, 40473, 40085, 40057, 40056, 40405, 40428,
                   40086, 40096, 40651, 226559, 226560, 227510, 226561, 226584, 226563, 226564,
                   226565, 226567, 226557, 226558)
  AND o.charttime >= s.intime AND o.charttime <= s.intime + INTERVAL 24 HOUR
GROUP BY s.subject_id, s.hadm_id, s.icustay_id

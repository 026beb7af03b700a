SELECT s.icustay_id, MIN(c.charttime) - INTERVAL 1 HOUR AS starttime,
       MAX(c.charttime) + INTERVAL 4 HOUR AS endtime
FROM icustays s JOIN chartevents c ON c.icustay_id = s.icustay_id
WHERE c.charttime >= s.intime AND c.charttime <= s.intime + INTERVAL 24 HOUR
  AND c.itemid IN (467, 469, 226732) AND c.value IN ('CPAP Mask', 'Bipap Mask')
GROUP BY s.icustay_id

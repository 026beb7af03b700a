SELECT s.subject_id, s.hadm_id, s.icustay_id,
  CASE WHEN EXISTS (
    SELECT 1 FROM chartevents c
    WHERE c.icustay_id = s.icustay_id
      AND c.charttime >= s.intime AND c.charttime <= s.intime + INTERVAL 24 HOUR
      AND c.value IS NOT NULL AND c.value <> ''
      AND (c.itemid IN (445, 448, 449, 450, 1340, 1486, 1600, 224687,
                        639, 654, 681, 682, 683, 684, 224685, 224684, 224686,
                        218, 436, 535, 444, 459, 224697, 224695, 224696, 224746, 224747,
                        221, 1, 1211, 1655, 2000, 226873, 224738, 224419, 224750, 227187,
                        543, 5865, 5866, 224707, 224709, 224705, 224706,
                        60, 437, 505, 506, 686, 220339, 224700, 3459,
                        501, 502, 503, 224702, 223, 667, 668, 669, 670, 671, 672,
                        157, 158, 1852, 3398, 3399, 3400, 3401, 3402, 3403, 3404, 8382, 227809, 227810,
                        224701)
           OR (c.itemid = 720 AND c.value <> 'Other/Remarks')
           OR (c.itemid = 467 AND c.value = 'Ventilator'))
  ) THEN 1 ELSE 0 END::INTEGER AS mechvent
FROM icustays s

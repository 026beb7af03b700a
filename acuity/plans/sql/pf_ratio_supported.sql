-- uses: arterial_blood_gas, vent_episodes, cpap_window
SELECT g.icustay_id, MIN(g.pao2fio2) AS pao2fio2_vent_min
FROM arterial_blood_gas g
WHERE EXISTS (SELECT 1 FROM vent_episodes e WHERE e.icustay_id = g.icustay_id
                AND g.charttime >= e.starttime AND g.charttime <= e.endtime)
   OR EXISTS (SELECT 1 FROM cpap_window w WHERE w.icustay_id = g.icustay_id
                AND g.charttime >= w.starttime AND g.charttime <= w.endtime)
GROUP BY g.icustay_id

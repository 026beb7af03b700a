-- uses: arterial_blood_gas, vent_episodes
WITH f AS (
  SELECT g.icustay_id, g.pao2fio2,
    EXISTS (SELECT 1 FROM vent_episodes e WHERE e.icustay_id = g.icustay_id
              AND g.charttime >= e.starttime AND g.charttime <= e.endtime) AS vent
  FROM arterial_blood_gas g
)
SELECT icustay_id, MIN(CASE WHEN NOT vent THEN pao2fio2 END) AS pao2fio2_novent_min,
       MIN(CASE WHEN vent THEN pao2fio2 END) AS pao2fio2_vent_min
FROM f GROUP BY icustay_id

WITH f AS (
  SELECT subject_id, hadm_id, icustay_id, intime,
         ROW_NUMBER() OVER (PARTITION BY subject_id, hadm_id ORDER BY intime, icustay_id) AS rn
  FROM icustays
)
SELECT a.subject_id, a.hadm_id,
  CASE WHEN a.has_chartevents_data = 1 AND f.intime < a.admittime + INTERVAL 24 HOUR
       THEN f.icustay_id END AS icustay_id
FROM admissions a LEFT JOIN f ON f.subject_id = a.subject_id AND f.hadm_id = a.hadm_id AND f.rn = 1

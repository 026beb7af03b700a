-- uses: gcs_series
WITH r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY icustay_id ORDER BY gcs, charttime) AS rn
  FROM gcs_series
)
SELECT s.subject_id, s.hadm_id, s.icustay_id, r.gcs AS mingcs, r.gcsmotor, r.gcsverbal,
       r.gcseyes, r.endotrachflag
FROM icustays s LEFT JOIN r ON r.icustay_id = s.icustay_id AND r.rn = 1

SELECT s.subject_id, s.hadm_id, s.icustay_id,
  CASE WHEN a.admission_type IS NULL THEN NULL
       WHEN a.admission_type = 'ELECTIVE' AND EXISTS (
         SELECT 1 FROM services sv
         WHERE sv.hadm_id = s.hadm_id AND sv.transfertime < s.intime + INTERVAL 24 HOUR
           AND (lower(sv.curr_service) LIKE '%surg%' OR sv.curr_service = 'ORTHO'))
       THEN 1 ELSE 0 END::INTEGER AS electivesurgery
FROM icustays s JOIN admissions a ON a.hadm_id = s.hadm_id

SELECT s.subject_id, s.hadm_id, s.icustay_id,
  CASE WHEN a.deathtime >= s.intime AND a.deathtime <= s.outtime THEN 1
       WHEN a.deathtime <= s.intime THEN 1
       WHEN a.dischtime <= s.outtime AND a.discharge_location = 'DEAD/EXPIRED' THEN 1
       ELSE 0 END::INTEGER AS icustay_expire_flag,
  a.hospital_expire_flag
FROM icustays s JOIN admissions a ON a.hadm_id = s.hadm_id

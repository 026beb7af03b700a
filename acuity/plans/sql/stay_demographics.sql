SELECT s.subject_id, s.hadm_id, s.icustay_id,
  floor((epoch(s.intime) - epoch(p.dob)) / (365.242 * 86400))::INTEGER AS age,
  round((epoch(s.intime) - epoch(p.dob)) / (365.242 * 86400), 2)::DOUBLE AS age_years,
  CASE WHEN epoch(s.intime) - epoch(p.dob) <= 12 * 86400 THEN 'neonate'
       WHEN epoch(s.intime) - epoch(p.dob) <= 180 * 86400 THEN 'middle'
       ELSE 'adult' END AS icustay_age_group,
  (epoch(s.intime) - epoch(a.admittime))::BIGINT AS preiculos
FROM icustays s
JOIN admissions a ON a.hadm_id = s.hadm_id
JOIN patients p ON p.subject_id = s.subject_id

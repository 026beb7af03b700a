SELECT 'patients' AS table_name, COUNT(*) AS rows, COUNT(DISTINCT subject_id) AS patients_n, NULL::BIGINT AS admissions_n FROM patients
UNION ALL SELECT 'admissions', COUNT(*), COUNT(DISTINCT subject_id), COUNT(DISTINCT hadm_id) FROM admissions
UNION ALL SELECT 'icustays', COUNT(*), COUNT(DISTINCT subject_id), COUNT(DISTINCT hadm_id) FROM icustays
UNION ALL SELECT 'chartevents', COUNT(*), COUNT(DISTINCT subject_id), COUNT(DISTINCT hadm_id) FROM chartevents
UNION ALL SELECT 'labevents', COUNT(*), COUNT(DISTINCT subject_id), COUNT(DISTINCT hadm_id) FROM labevents
UNION ALL SELECT 'outputevents', COUNT(*), COUNT(DISTINCT subject_id), COUNT(DISTINCT hadm_id) FROM outputevents
UNION ALL SELECT 'inputevents_cv', COUNT(*), COUNT(DISTINCT subject_id), COUNT(DISTINCT hadm_id) FROM inputevents_cv
UNION ALL SELECT 'inputevents_mv', COUNT(*), COUNT(DISTINCT subject_id), COUNT(DISTINCT hadm_id) FROM inputevents_mv
UNION ALL SELECT 'procedureevents_mv', COUNT(*), COUNT(DISTINCT subject_id), COUNT(DISTINCT hadm_id) FROM procedureevents_mv
UNION ALL SELECT 'noteevents', COUNT(*), COUNT(DISTINCT subject_id), COUNT(DISTINCT hadm_id) FROM noteevents
UNION ALL SELECT 'services', COUNT(*), COUNT(DISTINCT subject_id), COUNT(DISTINCT hadm_id) FROM services
UNION ALL SELECT 'diagnoses_icd', COUNT(*), COUNT(DISTINCT subject_id), COUNT(DISTINCT hadm_id) FROM diagnoses_icd
UNION ALL SELECT 'holdout_patients', COUNT(*), COUNT(DISTINCT subject_id), NULL FROM holdout_patients

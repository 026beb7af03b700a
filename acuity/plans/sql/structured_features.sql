-- uses: admission_scores, patient_groups
SELECT subject_id, hadm_id, CASE WHEN gender = 'M' THEN 1 ELSE 0 END AS sex,
  coalesce(oasis, 0) AS oasis_num, coalesce(sapsii, 0) AS sapsii_num, coalesce(sofa, 0) AS sofa_num,
  age, hospital_expire_flag AS hosp_death
FROM admission_scores
WHERE subject_id IN (SELECT subject_id FROM patient_groups)

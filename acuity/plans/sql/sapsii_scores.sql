-- uses: stay_demographics, vitals_first_day, pf_ratio_supported, urine_first_day, labs_first_day, gcs_first_day, comorbidities, admission_class
WITH c AS (
  SELECT d.icustay_id, d.age_years AS age, v.heartrate_min, v.heartrate_max, v.sysbp_min,
    v.sysbp_max, v.tempc_min, v.tempc_max, pf.pao2fio2_vent_min, u.urineoutput, l.bun_max,
    l.wbc_min, l.wbc_max, l.potassium_min, l.potassium_max, l.sodium_min, l.sodium_max,
    l.bicarbonate_min, l.bicarbonate_max, l.bilirubin_max, g.mingcs, cm.aids, cm.hem, cm.mets,
    ac.admissiontype
  FROM stay_demographics d
  LEFT JOIN vitals_first_day v ON v.icustay_id = d.icustay_id
  LEFT JOIN pf_ratio_supported pf ON pf.icustay_id = d.icustay_id
  LEFT JOIN urine_first_day u ON u.icustay_id = d.icustay_id
  LEFT JOIN labs_first_day l ON l.icustay_id = d.icustay_id
  LEFT JOIN gcs_first_day g ON g.icustay_id = d.icustay_id
  LEFT JOIN comorbidities cm ON cm.hadm_id = d.hadm_id
  LEFT JOIN admission_class ac ON ac.hadm_id = d.hadm_id
), s AS (
  SELECT icustay_id,
    CASE WHEN age IS NULL THEN NULL WHEN age < 40 THEN 0 WHEN age < 60 THEN 7 WHEN age < 70 THEN 12
         WHEN age < 75 THEN 15 WHEN age < 80 THEN 16 WHEN age >= 80 THEN 18 END AS age_score,
    CASE WHEN heartrate_max IS NULL THEN NULL WHEN heartrate_min < 40 THEN 11
         WHEN heartrate_max >= 160 THEN 7 WHEN heartrate_max >= 120 THEN 4
         WHEN heartrate_min < 70 THEN 2 ELSE 0 END AS hr_score,
    CASE WHEN sysbp_min IS NULL THEN NULL WHEN sysbp_min < 70 THEN 13 WHEN sysbp_min < 100 THEN 5
         WHEN sysbp_max >= 200 THEN 2 ELSE 0 END AS sysbp_score,
    CASE WHEN tempc_max IS NULL THEN NULL WHEN tempc_min < 39.0 THEN 0 ELSE 3 END AS temp_score,
    CASE WHEN pao2fio2_vent_min IS NULL THEN NULL WHEN pao2fio2_vent_min < 100 THEN 11
         WHEN pao2fio2_vent_min < 200 THEN 9 ELSE 6 END AS pao2fio2_score,
    CASE WHEN urineoutput IS NULL THEN NULL WHEN urineoutput < 500 THEN 11
         WHEN urineoutput < 1000 THEN 4 ELSE 0 END AS uo_score,
    CASE WHEN bun_max IS NULL THEN NULL WHEN bun_max < 28 THEN 0 WHEN bun_max < 83 THEN 6
         WHEN bun_max >= 84 THEN 10 END AS bun_score,
    CASE WHEN wbc_max IS NULL THEN NULL WHEN wbc_min < 1 THEN 12 WHEN wbc_max >= 20 THEN 3
         ELSE 0 END AS wbc_score,
    CASE WHEN potassium_max IS NULL THEN NULL WHEN potassium_min < 3 THEN 3
         WHEN potassium_max >= 5 THEN 3 ELSE 0 END AS potassium_score,
    CASE WHEN sodium_max IS NULL THEN NULL WHEN sodium_min < 125 THEN 5
         WHEN sodium_max >= 145 THEN 1 ELSE 0 END AS sodium_score,
    CASE WHEN bicarbonate_max IS NULL THEN NULL WHEN bicarbonate_min < 15 THEN 5
         WHEN bicarbonate_min < 20 THEN 3 ELSE 0 END AS bicarbonate_score,
    CASE WHEN bilirubin_max IS NULL THEN NULL WHEN bilirubin_max < 4 THEN 0
         WHEN bilirubin_max < 6 THEN 4 ELSE 9 END AS bilirubin_score,
    CASE WHEN mingcs IS NULL THEN NULL WHEN mingcs < 3 THEN NULL WHEN mingcs < 6 THEN 26
         WHEN mingcs < 9 THEN 13 WHEN mingcs < 11 THEN 7 WHEN mingcs < 14 THEN 5
         WHEN mingcs >= 14 AND mingcs <= 15 THEN 0 END AS gcs_score,
    CASE WHEN aids = 1 THEN 17 WHEN hem = 1 THEN 10 WHEN mets = 1 THEN 9 ELSE 0 END AS comorbidity_score,
    CASE WHEN admissiontype = 'ScheduledSurgical' THEN 0 WHEN admissiontype = 'Medical' THEN 6
         WHEN admissiontype = 'UnscheduledSurgical' THEN 8 END AS admissiontype_score
  FROM c
), t AS (
  SELECT s.*, (coalesce(age_score, 0) + coalesce(hr_score, 0) + coalesce(sysbp_score, 0)
    + coalesce(temp_score, 0) + coalesce(pao2fio2_score, 0) + coalesce(uo_score, 0)
    + coalesce(bun_score, 0) + coalesce(wbc_score, 0) + coalesce(potassium_score, 0)
    + coalesce(sodium_score, 0) + coalesce(bicarbonate_score, 0) + coalesce(bilirubin_score, 0)
    + coalesce(gcs_score, 0) + coalesce(comorbidity_score, 0) + coalesce(admissiontype_score, 0))::INTEGER AS sapsii
  FROM s
)
SELECT i.subject_id, i.hadm_id, i.icustay_id, t.sapsii,
  1 / (1 + exp(-(-7.7631 + 0.0737 * t.sapsii + 0.9971 * ln(t.sapsii + 1)))) AS sapsii_prob,
  t.age_score::INTEGER AS age_score, t.hr_score::INTEGER AS hr_score,
  t.sysbp_score::INTEGER AS sysbp_score, t.temp_score::INTEGER AS temp_score,
  t.pao2fio2_score::INTEGER AS pao2fio2_score, t.uo_score::INTEGER AS uo_score,
  t.bun_score::INTEGER AS bun_score, t.wbc_score::INTEGER AS wbc_score,
  t.potassium_score::INTEGER AS potassium_score, t.sodium_score::INTEGER AS sodium_score,
  t.bicarbonate_score::INTEGER AS bicarbonate_score, t.bilirubin_score::INTEGER AS bilirubin_score,
  t.gcs_score::INTEGER AS gcs_score, t.comorbidity_score::INTEGER AS comorbidity_score,
  t.admissiontype_score::INTEGER AS admissiontype_score
FROM icustays i LEFT JOIN t ON t.icustay_id = i.icustay_id

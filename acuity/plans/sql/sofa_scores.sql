-- uses: pf_ratio_by_vent, labs_first_day, vasopressor_rates, vitals_first_day, gcs_first_day, urine_first_day
WITH c AS (
  SELECT i.subject_id, i.hadm_id, i.icustay_id, pf.pao2fio2_novent_min, pf.pao2fio2_vent_min,
    l.platelet_min, l.bilirubin_max, l.creatinine_max, va.rate_norepinephrine, va.rate_epinephrine,
    va.rate_dopamine, va.rate_dobutamine, v.meanbp_min, g.mingcs, u.urineoutput
  FROM icustays i
  LEFT JOIN pf_ratio_by_vent pf ON pf.icustay_id = i.icustay_id
  LEFT JOIN labs_first_day l ON l.icustay_id = i.icustay_id
  LEFT JOIN vasopressor_rates va ON va.icustay_id = i.icustay_id
  LEFT JOIN vitals_first_day v ON v.icustay_id = i.icustay_id
  LEFT JOIN gcs_first_day g ON g.icustay_id = i.icustay_id
  LEFT JOIN urine_first_day u ON u.icustay_id = i.icustay_id
), s AS (
  SELECT subject_id, hadm_id, icustay_id,
    CASE WHEN pao2fio2_vent_min < 100 THEN 4 WHEN pao2fio2_vent_min < 200 THEN 3
         WHEN pao2fio2_novent_min < 300 THEN 2 WHEN pao2fio2_novent_min < 400 THEN 1
         WHEN coalesce(pao2fio2_vent_min, pao2fio2_novent_min) IS NULL THEN NULL ELSE 0 END AS respiration,
    CASE WHEN platelet_min < 20 THEN 4 WHEN platelet_min < 50 THEN 3 WHEN platelet_min < 100 THEN 2
         WHEN platelet_min < 150 THEN 1 WHEN platelet_min IS NULL THEN NULL ELSE 0 END AS coagulation,
    CASE WHEN bilirubin_max >= 12 THEN 4 WHEN bilirubin_max >= 6 THEN 3 WHEN bilirubin_max >= 2 THEN 2
         WHEN bilirubin_max >= 1.2 THEN 1 WHEN bilirubin_max IS NULL THEN NULL ELSE 0 END AS liver,
    CASE WHEN rate_dopamine > 15 OR rate_epinephrine > 0.1 OR rate_norepinephrine > 0.1 THEN 4
         WHEN rate_dopamine > 5 OR rate_epinephrine <= 0.1 OR rate_norepinephrine <= 0.1 THEN 3
         WHEN rate_dopamine > 0 OR rate_dobutamine > 0 THEN 2
         WHEN meanbp_min < 70 THEN 1
         WHEN coalesce(meanbp_min, rate_dopamine, rate_dobutamine, rate_epinephrine, rate_norepinephrine) IS NULL THEN NULL
         ELSE 0 END AS cardiovascular,
    CASE WHEN mingcs >= 13 AND mingcs <= 14 THEN 1 WHEN mingcs >= 10 AND mingcs <= 12 THEN 2
         WHEN mingcs >= 6 AND mingcs <= 9 THEN 3 WHEN mingcs < 6 THEN 4
         WHEN mingcs IS NULL THEN NULL ELSE 0 END AS cns,
    CASE WHEN creatinine_max >= 5 THEN 4 WHEN urineoutput < 200 THEN 4
         WHEN creatinine_max >= 3.5 AND creatinine_max < 5 THEN 3 WHEN urineoutput < 500 THEN 3
         WHEN creatinine_max >= 2 AND creatinine_max < 3.5 THEN 2
         WHEN creatinine_max >= 1.2 AND creatinine_max < 2 THEN 1
         WHEN coalesce(urineoutput, creatinine_max) IS NULL THEN NULL ELSE 0 END AS renal
  FROM c
)
SELECT subject_id, hadm_id, icustay_id,
  (coalesce(respiration, 0) + coalesce(coagulation, 0) + coalesce(liver, 0)
   + coalesce(cardiovascular, 0) + coalesce(cns, 0) + coalesce(renal, 0))::INTEGER AS sofa,
  respiration::INTEGER AS respiration, coagulation::INTEGER AS coagulation, liver::INTEGER AS liver,
  cardiovascular::INTEGER AS cardiovascular, cns::INTEGER AS cns, renal::INTEGER AS renal
FROM s

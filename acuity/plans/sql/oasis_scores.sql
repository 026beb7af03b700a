-- uses: stay_demographics, icu_death_flag, gcs_first_day, vitals_first_day, urine_first_day, vent_first_day, elective_surgery
WITH c AS (
  SELECT d.subject_id, d.hadm_id, d.icustay_id, d.icustay_age_group, d.age, d.preiculos,
    x.hospital_expire_flag, x.icustay_expire_flag, g.mingcs AS gcs,
    v.heartrate_min, v.heartrate_max, v.meanbp_min, v.meanbp_max, v.resprate_min, v.resprate_max,
    v.tempc_min, v.tempc_max, u.urineoutput, m.mechvent, e.electivesurgery
  FROM stay_demographics d
  JOIN icu_death_flag x ON x.icustay_id = d.icustay_id
  LEFT JOIN gcs_first_day g ON g.icustay_id = d.icustay_id
  LEFT JOIN vitals_first_day v ON v.icustay_id = d.icustay_id
  LEFT JOIN urine_first_day u ON u.icustay_id = d.icustay_id
  LEFT JOIN vent_first_day m ON m.icustay_id = d.icustay_id
  LEFT JOIN elective_surgery e ON e.icustay_id = d.icustay_id
), s AS (
  SELECT c.*,
    CASE WHEN age IS NULL THEN NULL WHEN age < 24 THEN 0 WHEN age <= 53 THEN 3 WHEN age <= 77 THEN 6
         WHEN age <= 89 THEN 9 WHEN age >= 90 THEN 7 ELSE 0 END AS age_score,
    CASE WHEN preiculos IS NULL THEN NULL WHEN preiculos < 612 THEN 5 WHEN preiculos < 17820 THEN 3
         WHEN preiculos < 86400 THEN 0 WHEN preiculos < 1122480 THEN 1 ELSE 2 END AS preiculos_score,
    CASE WHEN gcs IS NULL THEN NULL WHEN gcs <= 7 THEN 10 WHEN gcs < 14 THEN 4 WHEN gcs = 14 THEN 3
         ELSE 0 END AS gcs_score,
    CASE WHEN heartrate_max IS NULL THEN NULL WHEN heartrate_max > 125 THEN 6
         WHEN heartrate_min < 33 THEN 4 WHEN heartrate_max >= 107 AND heartrate_max <= 125 THEN 3
         WHEN heartrate_max >= 89 AND heartrate_max <= 106 THEN 1 ELSE 0 END AS heartrate_score,
    CASE WHEN meanbp_min IS NULL THEN NULL WHEN meanbp_min < 20.65 THEN 4 WHEN meanbp_min < 51 THEN 3
         WHEN meanbp_max > 143.44 THEN 3 WHEN meanbp_min >= 51 AND meanbp_min < 61.33 THEN 2
         ELSE 0 END AS meanbp_score,
    CASE WHEN resprate_min IS NULL THEN NULL WHEN resprate_min < 6 THEN 10 WHEN resprate_max > 44 THEN 9
         WHEN resprate_max > 30 THEN 6 WHEN resprate_max > 22 THEN 1 WHEN resprate_min < 13 THEN 1
         ELSE 0 END AS resprate_score,
    CASE WHEN tempc_max IS NULL THEN NULL WHEN tempc_max > 39.88 THEN 6
         WHEN tempc_min >= 33.22 AND tempc_min <= 35.93 THEN 4
         WHEN tempc_max >= 33.22 AND tempc_max <= 35.93 THEN 4 WHEN tempc_min < 33.22 THEN 3
         WHEN tempc_min > 35.93 AND tempc_min <= 36.39 THEN 2
         WHEN tempc_max >= 36.89 AND tempc_max <= 39.88 THEN 2 ELSE 0 END AS temp_score,
    CASE WHEN urineoutput IS NULL THEN NULL WHEN urineoutput < 671.09 THEN 10
         WHEN urineoutput > 6896.80 THEN 8 WHEN urineoutput >= 671.09 AND urineoutput <= 1426.99 THEN 5
         WHEN urineoutput >= 1427.00 AND urineoutput <= 2544.14 THEN 1 ELSE 0 END AS urineoutput_score,
    CASE WHEN mechvent IS NULL THEN NULL WHEN mechvent = 1 THEN 9 ELSE 0 END AS mechvent_score,
    CASE WHEN electivesurgery IS NULL THEN NULL WHEN electivesurgery = 1 THEN 0 ELSE 6 END AS electivesurgery_score,
    CASE WHEN heartrate_max IS NULL THEN NULL WHEN heartrate_max > 125 THEN heartrate_max
         WHEN heartrate_min < 33 THEN heartrate_min
         WHEN heartrate_max >= 107 AND heartrate_max <= 125 THEN heartrate_max
         WHEN heartrate_max >= 89 AND heartrate_max <= 106 THEN heartrate_max
         ELSE (heartrate_min + heartrate_max) / 2 END AS heartrate,
    CASE WHEN meanbp_min IS NULL THEN NULL WHEN meanbp_min < 20.65 THEN meanbp_min
         WHEN meanbp_min < 51 THEN meanbp_min WHEN meanbp_max > 143.44 THEN meanbp_max
         WHEN meanbp_min >= 51 AND meanbp_min < 61.33 THEN meanbp_min
         ELSE (meanbp_min + meanbp_max) / 2 END AS meanbp,
    CASE WHEN resprate_min IS NULL THEN NULL WHEN resprate_min < 6 THEN resprate_min
         WHEN resprate_max > 44 THEN resprate_max WHEN resprate_max > 30 THEN resprate_max
         WHEN resprate_max > 22 THEN resprate_max WHEN resprate_min < 13 THEN resprate_min
         ELSE (resprate_min + resprate_max) / 2 END AS resprate,
    CASE WHEN tempc_max IS NULL THEN NULL WHEN tempc_max > 39.88 THEN tempc_max
         WHEN tempc_min >= 33.22 AND tempc_min <= 35.93 THEN tempc_min
         WHEN tempc_max >= 33.22 AND tempc_max <= 35.93 THEN tempc_max
         WHEN tempc_min < 33.22 THEN tempc_min
         WHEN tempc_min > 35.93 AND tempc_min <= 36.39 THEN tempc_min
         WHEN tempc_max >= 36.89 AND tempc_max <= 39.88 THEN tempc_max
         ELSE (tempc_min + tempc_max) / 2 END AS temp
  FROM c
), t AS (
  SELECT s.*, (coalesce(age_score, 0) + coalesce(preiculos_score, 0) + coalesce(gcs_score, 0)
    + coalesce(heartrate_score, 0) + coalesce(meanbp_score, 0) + coalesce(resprate_score, 0)
    + coalesce(temp_score, 0) + coalesce(urineoutput_score, 0) + coalesce(mechvent_score, 0)
    + coalesce(electivesurgery_score, 0))::INTEGER AS oasis
  FROM s
)
SELECT subject_id, hadm_id, icustay_id, icustay_age_group, hospital_expire_flag, icustay_expire_flag,
  oasis, 1 / (1 + exp(6.1746 - 0.1275 * oasis)) AS oasis_prob, age, age_score::INTEGER AS age_score,
  preiculos, preiculos_score::INTEGER AS preiculos_score, gcs, gcs_score::INTEGER AS gcs_score,
  heartrate::DOUBLE AS heartrate, heartrate_score::INTEGER AS heartrate_score,
  meanbp::DOUBLE AS meanbp, meanbp_score::INTEGER AS meanbp_score,
  resprate::DOUBLE AS resprate, resprate_score::INTEGER AS resprate_score,
  temp::DOUBLE AS temp, temp_score::INTEGER AS temp_score, urineoutput,
  urineoutput_score::INTEGER AS urineoutput_score, mechvent, mechvent_score::INTEGER AS mechvent_score,
  electivesurgery, electivesurgery_score::INTEGER AS electivesurgery_score
FROM t

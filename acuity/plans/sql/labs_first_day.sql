WITH l AS (
  SELECT s.icustay_id,
    CASE itemid WHEN 50868 THEN 'aniongap' WHEN 50862 THEN 'albumin' WHEN 50882 THEN 'bicarbonate'
      WHEN 50885 THEN 'bilirubin' WHEN 50912 THEN 'creatinine' WHEN 50806 THEN 'chloride'
      WHEN 50902 THEN 'chloride' WHEN 50809 THEN 'glucose' WHEN 50931 THEN 'glucose'
      WHEN 50810 THEN 'hematocrit' WHEN 51221 THEN 'hematocrit' WHEN 50811 THEN 'hemoglobin'
      WHEN 51222 THEN 'hemoglobin' WHEN 50813 THEN 'lactate' WHEN 51265 THEN 'platelet'
      WHEN 50822 THEN 'potassium' WHEN 50971 THEN 'potassium' WHEN 51275 THEN 'ptt'
      WHEN 51237 THEN 'inr' WHEN 51274 THEN 'pt' WHEN 50824 THEN 'sodium' WHEN 50983 THEN 'sodium'
      WHEN 51006 THEN 'bun' WHEN 51300 THEN 'wbc' WHEN 51301 THEN 'wbc' END AS label,
    CASE
      WHEN itemid = 50862 AND valuenum > 10 THEN NULL
      WHEN itemid = 50868 AND valuenum > 10000 THEN NULL
      WHEN itemid = 50882 AND valuenum > 10000 THEN NULL
      WHEN itemid = 50885 AND valuenum > 150 THEN NULL
      WHEN itemid IN (50806, 50902) AND valuenum > 10000 THEN NULL
      WHEN itemid = 50912 AND valuenum > 150 THEN NULL
      WHEN itemid IN (50809, 50931) AND valuenum > 10000 THEN NULL
      WHEN itemid IN (50810, 51221) AND valuenum > 100 THEN NULL
      WHEN itemid IN (50811, 51222) AND valuenum > 50 THEN NULL
      WHEN itemid = 50813 AND valuenum > 50 THEN NULL
      WHEN itemid = 51265 AND valuenum > 10000 THEN NULL
      WHEN itemid IN (50822, 50971) AND valuenum > 30 THEN NULL
      WHEN itemid = 51275 AND valuenum > 150 THEN NULL
      WHEN itemid = 51237 AND valuenum > 50 THEN NULL
      WHEN itemid = 51274 AND valuenum > 150 THEN NULL
      WHEN itemid IN (50824, 50983) AND valuenum > 200 THEN NULL
      WHEN itemid = 51006 AND valuenum > 300 THEN NULL
      WHEN itemid IN (51300, 51301) AND valuenum > 1000 THEN NULL
      ELSE valuenum END AS v
  FROM icustays s
  JOIN labevents le ON le.subject_id = s.subject_id AND le.hadm_id = s.hadm_id
  WHERE le.charttime >= s.intime - INTERVAL 6 HOUR AND le.charttime <= s.intime + INTERVAL 24 HOUR
    AND le.valuenum > 0
    AND le.itemid IN (50868, 50862, 50882, 50885, 50912, 50806, 50902, 50809, 50931, 50810, 51221,
                      50811, 51222, 50813, 51265, 50822, 50971, 51275, 51237, 51274, 50824, 50983,
                      51006, 51300, 51301)
), agg AS (
  SELECT icustay_id,
    MIN(CASE WHEN label = 'aniongap' THEN v END) AS aniongap_min, MAX(CASE WHEN label = 'aniongap' THEN v END) AS aniongap_max,
    MIN(CASE WHEN label = 'albumin' THEN v END) AS albumin_min, MAX(CASE WHEN label = 'albumin' THEN v END) AS albumin_max,
    MIN(CASE WHEN label = 'bicarbonate' THEN v END) AS bicarbonate_min, MAX(CASE WHEN label = 'bicarbonate' THEN v END) AS bicarbonate_max,
    MIN(CASE WHEN label = 'bilirubin' THEN v END) AS bilirubin_min, MAX(CASE WHEN label = 'bilirubin' THEN v END) AS bilirubin_max,
    MIN(CASE WHEN label = 'creatinine' THEN v END) AS creatinine_min, MAX(CASE WHEN label = 'creatinine' THEN v END) AS creatinine_max,
    MIN(CASE WHEN label = 'chloride' THEN v END) AS chloride_min, MAX(CASE WHEN label = 'chloride' THEN v END) AS chloride_max,
    MIN(CASE WHEN label = 'glucose' THEN v END) AS glucose_min, MAX(CASE WHEN label = 'glucose' THEN v END) AS glucose_max,
    MIN(CASE WHEN label = 'hematocrit' THEN v END) AS hematocrit_min, MAX(CASE WHEN label = 'hematocrit' THEN v END) AS hematocrit_max,
    MIN(CASE WHEN label = 'hemoglobin' THEN v END) AS hemoglobin_min, MAX(CASE WHEN label = 'hemoglobin' THEN v END) AS hemoglobin_max,
    MIN(CASE WHEN label = 'lactate' THEN v END) AS lactate_min, MAX(CASE WHEN label = 'lactate' THEN v END) AS lactate_max,
    MIN(CASE WHEN label = 'platelet' THEN v END) AS platelet_min, MAX(CASE WHEN label = 'platelet' THEN v END) AS platelet_max,
    MIN(CASE WHEN label = 'potassium' THEN v END) AS potassium_min, MAX(CASE WHEN label = 'potassium' THEN v END) AS potassium_max,
    MIN(CASE WHEN label = 'ptt' THEN v END) AS ptt_min, MAX(CASE WHEN label = 'ptt' THEN v END) AS ptt_max,
    MIN(CASE WHEN label = 'inr' THEN v END) AS inr_min, MAX(CASE WHEN label = 'inr' THEN v END) AS inr_max,
    MIN(CASE WHEN label = 'pt' THEN v END) AS pt_min, MAX(CASE WHEN label = 'pt' THEN v END) AS pt_max,
    MIN(CASE WHEN label = 'sodium' THEN v END) AS sodium_min, MAX(CASE WHEN label = 'sodium' THEN v END) AS sodium_max,
    MIN(CASE WHEN label = 'bun' THEN v END) AS bun_min, MAX(CASE WHEN label = 'bun' THEN v END) AS bun_max,
    MIN(CASE WHEN label = 'wbc' THEN v END) AS wbc_min, MAX(CASE WHEN label = 'wbc' THEN v END) AS wbc_max
  FROM l GROUP BY icustay_id
)
SELECT s.subject_id, s.hadm_id, s.icustay_id,
  aniongap_min, aniongap_max, albumin_min, albumin_max, bicarbonate_min, bicarbonate_max,
  bilirubin_min, bilirubin_max, creatinine_min, creatinine_max, chloride_min, chloride_max,
  glucose_min, glucose_max, hematocrit_min, hematocrit_max, hemoglobin_min, hemoglobin_max,
  lactate_min, lactate_max, platelet_min, platelet_max, potassium_min, potassium_max,
  ptt_min, ptt_max, inr_min, inr_max, pt_min, pt_max, sodium_min, sodium_max,
  bun_min, bun_max, wbc_min, wbc_max
FROM icustays s LEFT JOIN agg a ON a.icustay_id = s.icustay_id

-- uses: oasis_scores, sapsii_scores, sofa_scores
SELECT i.first_careunit AS careunit, COUNT(*)::BIGINT AS stays, AVG(o.oasis::DOUBLE) AS mean_oasis,
  AVG(s.sapsii::DOUBLE) AS mean_sapsii, AVG(f.sofa::DOUBLE) AS mean_sofa,
  AVG(o.oasis_prob) AS mean_oasis_prob, AVG(s.sapsii_prob) AS mean_sapsii_prob,
  AVG(CASE WHEN o.icustay_id IS NOT NULL THEN o.hospital_expire_flag::DOUBLE END) AS death_rate
FROM icustays i
LEFT JOIN oasis_scores o ON o.icustay_id = i.icustay_id
LEFT JOIN sapsii_scores s ON s.icustay_id = i.icustay_id
LEFT JOIN sofa_scores f ON f.icustay_id = i.icustay_id
GROUP BY i.first_careunit

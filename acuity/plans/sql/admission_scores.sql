-- uses: first_icu_stay, oasis_scores, sapsii_scores, sofa_scores
SELECT a.subject_id, a.hadm_id, a.hospital_expire_flag, o.oasis, s.sapsii, f2.sofa, p.gender,
  (epoch(a.admittime) - epoch(p.dob)) / (86400 * 365.0) AS age,
  (epoch(a.dischtime) - epoch(a.admittime)) / 86400.0 AS los
FROM admissions a
JOIN patients p ON p.subject_id = a.subject_id
LEFT JOIN first_icu_stay f ON f.hadm_id = a.hadm_id
LEFT JOIN oasis_scores o ON o.icustay_id = f.icustay_id
LEFT JOIN sapsii_scores s ON s.icustay_id = f.icustay_id
LEFT JOIN sofa_scores f2 ON f2.icustay_id = f.icustay_id

-- uses: oasis_scores, sapsii_scores, sofa_scores
WITH s AS (
  SELECT icustay_id, hadm_id, 'oasis' AS score_name, oasis_prob AS score FROM oasis_scores
  UNION ALL SELECT icustay_id, hadm_id, 'sapsii', sapsii_prob FROM sapsii_scores
  UNION ALL SELECT icustay_id, hadm_id, 'sofa', sofa::DOUBLE FROM sofa_scores
), u AS (
  SELECT i.first_careunit AS careunit, s.score_name, s.score, a.hospital_expire_flag AS label
  FROM s JOIN admissions a ON a.hadm_id = s.hadm_id JOIN icustays i ON i.icustay_id = s.icustay_id
  WHERE s.score IS NOT NULL AND a.hospital_expire_flag IS NOT NULL
), pairs AS (
  SELECT p.careunit, p.score_name,
    avg(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0 END) AS auc
  FROM u p JOIN u n ON n.score_name = p.score_name AND n.careunit IS NOT DISTINCT FROM p.careunit
    AND p.label = 1 AND n.label = 0
  GROUP BY p.careunit, p.score_name
), grid AS (
  SELECT * FROM (SELECT DISTINCT first_careunit AS careunit FROM icustays),
    (VALUES ('oasis'), ('sapsii'), ('sofa')) t(score_name)
)
SELECT g.careunit, g.score_name, count(u.label)::BIGINT AS n, coalesce(sum(u.label), 0)::BIGINT AS positives,
  any_value(p.auc)::DOUBLE AS auc
FROM grid g LEFT JOIN u ON u.careunit IS NOT DISTINCT FROM g.careunit AND u.score_name = g.score_name
LEFT JOIN pairs p ON p.careunit IS NOT DISTINCT FROM g.careunit AND p.score_name = g.score_name
GROUP BY g.careunit, g.score_name

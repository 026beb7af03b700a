-- uses: oasis_scores, sapsii_scores, sofa_scores
WITH s AS (
  SELECT 'oasis' AS score_name, o.oasis_prob AS score, a.hospital_expire_flag AS label
  FROM oasis_scores o JOIN admissions a ON a.hadm_id = o.hadm_id
  UNION ALL
  SELECT 'sapsii', x.sapsii_prob, a.hospital_expire_flag FROM sapsii_scores x JOIN admissions a ON a.hadm_id = x.hadm_id
  UNION ALL
  SELECT 'sofa', f.sofa::DOUBLE, a.hospital_expire_flag FROM sofa_scores f JOIN admissions a ON a.hadm_id = f.hadm_id
), u AS (SELECT * FROM s WHERE score IS NOT NULL AND label IS NOT NULL),
pairs AS (
  SELECT p.score_name, SUM(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0 END) AS wins
  FROM u p JOIN u n ON n.score_name = p.score_name AND p.label = 1 AND n.label = 0
  GROUP BY p.score_name
), names AS (SELECT * FROM (VALUES ('oasis'), ('sapsii'), ('sofa')) t(score_name)),
c AS (SELECT score_name, COUNT(*) AS n, SUM(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS pos,
             SUM(CASE WHEN label = 0 THEN 1 ELSE 0 END) AS neg FROM u GROUP BY score_name)
SELECT names.score_name, coalesce(c.n, 0)::BIGINT AS n, coalesce(c.pos, 0)::BIGINT AS positives,
  CASE WHEN c.pos > 0 AND c.neg > 0 THEN coalesce(pairs.wins, 0) / (c.pos * c.neg) END::DOUBLE AS auc
FROM names LEFT JOIN c ON c.score_name = names.score_name
LEFT JOIN pairs ON pairs.score_name = names.score_name

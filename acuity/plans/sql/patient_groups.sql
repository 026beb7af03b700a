WITH h AS (SELECT DISTINCT subject_id FROM holdout_patients WHERE subject_id IS NOT NULL)
SELECT subject_id, 2 AS test FROM h
UNION ALL
SELECT p.subject_id,
  CASE WHEN ('0x' || substr(md5('8803:' || CAST(p.subject_id AS VARCHAR)), 1, 8))::BIGINT % 100 < 70
       THEN 0 ELSE 1 END AS test
FROM (SELECT DISTINCT subject_id FROM patients WHERE subject_id IS NOT NULL) p
WHERE p.subject_id NOT IN (SELECT subject_id FROM h)

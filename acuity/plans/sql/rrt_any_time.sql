-- uses: rrt_evidence
SELECT s.subject_id, s.hadm_id, s.icustay_id,
  CASE WHEN EXISTS (SELECT 1 FROM rrt_evidence e
                    WHERE e.icustay_id = s.icustay_id
                      AND (NOT e.carevue_only OR s.dbsource = 'carevue'))
       THEN 1 ELSE 0 END::INTEGER AS rrt
FROM icustays s

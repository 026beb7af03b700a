-- uses: structured_features
SELECT * FROM structured_features ORDER BY subject_id, hadm_id LIMIT 20

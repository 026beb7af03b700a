-- uses: clean_notes, patient_groups
SELECT c.subject_id, c.hadm_id, g.test,
  string_agg(c.clean, ' ' ORDER BY c.storetime, c.row_id) AS document
FROM clean_notes c JOIN patient_groups g ON g.subject_id = c.subject_id
GROUP BY c.subject_id, c.hadm_id, g.test

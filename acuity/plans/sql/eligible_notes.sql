-- uses: note_ingest
SELECT row_id, subject_id, hadm_id, storetime, category, text_flat
FROM note_ingest
WHERE storetime IS NOT NULL AND (iserror IS NULL OR iserror = '')
  AND (category IS NULL OR category <> 'Discharge summary')

-- uses: note_tokens, note_vocabulary
WITH e AS (SELECT subject_id, hadm_id, test, unnest(tokens) AS term FROM note_tokens)
SELECT e.subject_id, e.hadm_id, e.test, v.term_index, COUNT(*)::BIGINT AS count
FROM e JOIN note_vocabulary v ON v.term = e.term
GROUP BY e.subject_id, e.hadm_id, e.test, v.term_index

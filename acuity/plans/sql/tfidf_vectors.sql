-- uses: term_counts, idf_weights
SELECT c.subject_id, c.hadm_id, c.test, c.term_index, c.count * w.idf AS tfidf
FROM term_counts c JOIN idf_weights w ON w.term_index = c.term_index

-- uses: corpus_terms
SELECT (ROW_NUMBER() OVER (ORDER BY tf DESC, term ASC) - 1)::INTEGER AS term_index, term, df, tf
FROM corpus_terms WHERE df >= 20
ORDER BY tf DESC, term ASC LIMIT 500000

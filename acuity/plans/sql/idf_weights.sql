-- uses: note_tokens, note_vocabulary
SELECT term_index, term,
  ln(((SELECT COUNT(*) FROM note_tokens WHERE test = 0) + 1.0) / (df + 1.0)) AS idf
FROM note_vocabulary

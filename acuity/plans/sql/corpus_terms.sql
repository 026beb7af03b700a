-- uses: note_tokens
WITH d AS (SELECT row_number() OVER () AS doc, tokens FROM note_tokens WHERE test = 0),
e AS (SELECT doc, unnest(tokens) AS term FROM d)
SELECT term, COUNT(DISTINCT doc)::BIGINT AS df, COUNT(*)::BIGINT AS tf FROM e GROUP BY term

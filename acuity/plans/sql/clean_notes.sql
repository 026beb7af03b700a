-- uses: eligible_notes
WITH t AS (
  SELECT row_id, subject_id, hadm_id, storetime,
    list_filter(
      list_transform(string_split(rtrim(replace(regexp_replace(coalesce(text_flat, ''), '[^a-zA-Z]', ' ', 'g'), 'NEWLINE', ' ')), ' '), lambda x: lower(x)),
      lambda x: NOT list_contains(['the', 'and', 'of', 'to', 'a', 'in', 'with', 'for', 'on', 'is', 'was', 'were', 'at', 'by',
                              'from', 'no', 'not', 'this', 'that', 'as', 'be', 'has', 'had', 'will', 'ml', 'dl', 'mg', 'kg', 'pm'], x)) AS toks
  FROM eligible_notes
)
SELECT row_id, subject_id, hadm_id, storetime,
  CASE WHEN len(toks) > 2 THEN array_to_string(toks, ' ') ELSE '' END AS clean
FROM t

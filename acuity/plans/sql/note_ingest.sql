SELECT row_id, subject_id, hadm_id, chartdate,
  CASE WHEN regexp_full_match(charttime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
       THEN try_strptime(charttime, '%Y-%m-%d %H:%M:%S')::TIMESTAMPTZ END AS charttime,
  storetime, category, iserror,
  regexp_replace(
    regexp_replace(regexp_replace(text, '\r?\n', ' NEWLINE ', 'g'),
                   '[ \t\r\n\f\v\x{00A0}]+', ' ', 'g'),
    '^ | $', '', 'g') AS text_flat
FROM noteevents

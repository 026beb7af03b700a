-- uses: note_ingest
WITH e AS (
  SELECT row_id, subject_id, hadm_id, chartdate, text_flat AS t FROM note_ingest WHERE category = 'Echo'
), f AS (
  SELECT row_id, subject_id, hadm_id, chartdate,
    regexp_extract(t, 'Date/Time: \[\*\*([0-9]+-[0-9]+-[0-9]+)\*\*\] at ', 1) AS d,
    regexp_extract(t, 'Date/Time: \[\*\*[0-9]+-[0-9]+-[0-9]+\*\*\] at ([0-9]{1,2}:[0-9]{2})', 1) AS tm,
    regexp_extract(t, '(?s)Indication: (.*?) NEWLINE', 1) AS indication,
    regexp_extract(t, '(?s)Height: \(in\) (.*?) NEWLINE', 1) AS height_raw,
    regexp_extract(t, '(?s)Weight \(lb\): (.*?) NEWLINE', 1) AS weight_raw,
    regexp_extract(t, '(?s)BSA \(m2\): (.*?) NEWLINE', 1) AS bsa_raw,
    regexp_extract(t, '(?s)BP \(mm Hg\): (.*?) NEWLINE', 1) AS bp,
    regexp_extract(t, '(?s)HR \(bpm\): (.*?) NEWLINE', 1) AS hr_raw,
    regexp_extract(t, '(?s)Status: (.*?) NEWLINE', 1) AS status,
    regexp_extract(t, '(?s)Test: (.*?) NEWLINE', 1) AS test,
    regexp_extract(t, '(?s)Doppler: (.*?) NEWLINE', 1) AS doppler,
    regexp_extract(t, '(?s)Contrast: (.*?) NEWLINE', 1) AS contrast,
    regexp_extract(t, '(?s)Technical Quality: (.*?) NEWLINE', 1) AS technicalquality
  FROM e
)
SELECT row_id, subject_id, hadm_id, chartdate,
  CASE WHEN d <> '' AND tm <> '' THEN try_strptime(d || ' ' || tm, '%Y-%m-%d %H:%M')::TIMESTAMPTZ END AS charttime,
  indication,
  CASE WHEN height_raw NOT LIKE '%*%' AND regexp_full_match(trim(height_raw), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN CAST(trim(height_raw) AS DOUBLE) END AS height,
  CASE WHEN weight_raw NOT LIKE '%*%' AND regexp_full_match(trim(weight_raw), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN CAST(trim(weight_raw) AS DOUBLE) END AS weight,
  CASE WHEN bsa_raw LIKE '% m2%' AND bsa_raw NOT LIKE '%*%'
        AND regexp_full_match(trim(regexp_extract(bsa_raw, '^(.*?) m2', 1)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN CAST(trim(regexp_extract(bsa_raw, '^(.*?) m2', 1)) AS DOUBLE) END AS bsa,
  bp,
  CASE WHEN regexp_full_match(bp, '[0-9]+/[0-9]+') THEN CAST(regexp_extract(bp, '^([0-9]+)/', 1) AS DOUBLE) END AS bpsys,
  CASE WHEN regexp_full_match(bp, '[0-9]+/[0-9]+') THEN CAST(regexp_extract(bp, '/([0-9]+)$', 1) AS DOUBLE) END AS bpdias,
  CASE WHEN regexp_full_match(hr_raw, '[0-9]+') THEN CAST(hr_raw AS DOUBLE) END AS hr,
  status, test, doppler, contrast, technicalquality
FROM f

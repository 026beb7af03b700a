-- Chart rows with the text valuenum read as a plain decimal number.
SELECT row_id, subject_id, hadm_id, icustay_id, itemid, charttime, value,
       CASE WHEN regexp_full_match(trim(valuenum, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)),
                                   '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(trim(valuenum, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) AS DOUBLE)
       END AS valuenum,
       valueuom
FROM chartevents

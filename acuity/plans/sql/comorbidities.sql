WITH d AS (SELECT hadm_id, rpad(icd9_code, 5, ' ') AS c FROM diagnoses_icd)
SELECT hadm_id,
  MAX(CASE WHEN c BETWEEN '042  ' AND '0449 ' THEN 1 END)::INTEGER AS aids,
  MAX(CASE WHEN c BETWEEN '20000' AND '20238' OR c BETWEEN '20240' AND '20248'
             OR c BETWEEN '20250' AND '20302' OR c BETWEEN '20310' AND '20312'
             OR c BETWEEN '20302' AND '20382' OR c BETWEEN '20400' AND '20522'
             OR c BETWEEN '20580' AND '20702' OR c BETWEEN '20720' AND '20892'
             OR c = '2386 ' OR c = '2733 ' THEN 1 END)::INTEGER AS hem,
  MAX(CASE WHEN c BETWEEN '1960 ' AND '1991 ' OR c BETWEEN '20970' AND '20975'
             OR c = '20979' OR c = '78951' THEN 1 END)::INTEGER AS mets
FROM d GROUP BY hadm_id

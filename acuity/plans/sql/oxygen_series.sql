-- uses: chart_ingest
SELECT CASE WHEN itemid IN (646, 220277) THEN 'spo2' ELSE 'fio2' END AS series,
  subject_id, hadm_id, icustay_id, charttime,
  MAX(CASE WHEN itemid IN (646, 220277) AND valuenum > 0 AND valuenum <= 100 THEN valuenum
           WHEN itemid = 223835 AND valuenum > 0 AND valuenum <= 1 THEN valuenum * 100
           WHEN itemid = 223835 AND valuenum >= 21 AND valuenum <= 100 THEN valuenum
           WHEN itemid IN (3420, 3422) THEN valuenum
           WHEN itemid = 190 AND valuenum > 0.20 AND valuenum < 1 THEN valuenum * 100
      END) AS value
FROM chart_ingest
WHERE itemid IN (646, 220277, 223835, 3420, 3422, 190)
GROUP BY 1, subject_id, hadm_id, icustay_id, charttime

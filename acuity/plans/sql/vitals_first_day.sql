-- uses: chart_ingest
WITH v AS (
  SELECT s.subject_id, s.hadm_id, s.icustay_id,
    CASE WHEN c.itemid IN (211, 220045) THEN 'heartrate'
         WHEN c.itemid IN (51, 442, 455, 6701, 220179, 220050) THEN 'sysbp'
         WHEN c.itemid IN (8368, 8440, 8441, 8555, 220180, 220051) THEN 'diasbp'
         WHEN c.itemid IN (456, 52, 6702, 443, 220052, 220181, 225312) THEN 'meanbp'
         WHEN c.itemid IN (615, 618, 220210, 224690) THEN 'resprate'
         WHEN c.itemid IN (223761, 678, 223762, 676) THEN 'tempc'
         WHEN c.itemid IN (646, 220277) THEN 'spo2'
         ELSE 'glucose' END AS concept,
    CASE WHEN c.itemid IN (211, 220045) AND c.valuenum > 0 AND c.valuenum < 300 THEN c.valuenum
         WHEN c.itemid IN (51, 442, 455, 6701, 220179, 220050) AND c.valuenum > 0 AND c.valuenum < 400 THEN c.valuenum
         WHEN c.itemid IN (8368, 8440, 8441, 8555, 220180, 220051) AND c.valuenum > 0 AND c.valuenum < 300 THEN c.valuenum
         WHEN c.itemid IN (456, 52, 6702, 443, 220052, 220181, 225312) AND c.valuenum > 0 AND c.valuenum < 300 THEN c.valuenum
         WHEN c.itemid IN (615, 618, 220210, 224690) AND c.valuenum > 0 AND c.valuenum < 70 THEN c.valuenum
         WHEN c.itemid IN (223761, 678) AND c.valuenum > 70 AND c.valuenum < 120 THEN (c.valuenum - 32) / 1.8
         WHEN c.itemid IN (223762, 676) AND c.valuenum > 10 AND c.valuenum < 50 THEN c.valuenum
         WHEN c.itemid IN (646, 220277) AND c.valuenum > 0 AND c.valuenum <= 100 THEN c.valuenum
         WHEN c.itemid IN (807, 811, 1529, 3745, 3744, 225664, 220621, 226537) AND c.valuenum > 0 THEN c.valuenum
    END AS val
  FROM icustays s
  JOIN chart_ingest c
    ON c.subject_id = s.subject_id AND c.hadm_id = s.hadm_id AND c.icustay_id = s.icustay_id
  WHERE c.charttime >= s.intime AND c.charttime <= s.intime + INTERVAL 24 HOUR
    AND c.itemid IN (211, 220045, 51, 442, 455, 6701, 220179, 220050, 8368, 8440, 8441, 8555,
                     220180, 220051, 456, 52, 6702, 443, 220052, 220181, 225312, 615, 618,
                     220210, 224690, 223761, 678, 223762, 676, 646, 220277, 807, 811, 1529,
                     3745, 3744, 225664, 220621, 226537)
)
SELECT subject_id, hadm_id, icustay_id,
  MIN(CASE WHEN concept = 'heartrate' THEN val END) AS heartrate_min,
  MAX(CASE WHEN concept = 'heartrate' THEN val END) AS heartrate_max,
  MIN(CASE WHEN concept = 'sysbp' THEN val END) AS sysbp_min,
  MAX(CASE WHEN concept = 'sysbp' THEN val END) AS sysbp_max,
  MIN(CASE WHEN concept = 'diasbp' THEN val END) AS diasbp_min,
  MAX(CASE WHEN concept = 'diasbp' THEN val END) AS diasbp_max,
  MIN(CASE WHEN concept = 'meanbp' THEN val END) AS meanbp_min,
  MAX(CASE WHEN concept = 'meanbp' THEN val END) AS meanbp_max,
  MIN(CASE WHEN concept = 'resprate' THEN val END) AS resprate_min,
  MAX(CASE WHEN concept = 'resprate' THEN val END) AS resprate_max,
  MIN(CASE WHEN concept = 'tempc' THEN val END) AS tempc_min,
  MAX(CASE WHEN concept = 'tempc' THEN val END) AS tempc_max,
  MIN(CASE WHEN concept = 'spo2' THEN val END) AS spo2_min,
  MAX(CASE WHEN concept = 'spo2' THEN val END) AS spo2_max,
  MIN(CASE WHEN concept = 'glucose' THEN val END) AS glucose_min,
  MAX(CASE WHEN concept = 'glucose' THEN val END) AS glucose_max
FROM v
GROUP BY subject_id, hadm_id, icustay_id

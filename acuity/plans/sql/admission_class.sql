WITH f AS (
  SELECT hadm_id, curr_service,
         ROW_NUMBER() OVER (PARTITION BY hadm_id ORDER BY transfertime, row_id) AS rn
  FROM services
)
SELECT a.hadm_id,
  CASE WHEN lower(f.curr_service) LIKE '%surg%' AND a.admission_type = 'ELECTIVE' THEN 'ScheduledSurgical'
       WHEN lower(f.curr_service) LIKE '%surg%' AND a.admission_type IS NOT NULL THEN 'UnscheduledSurgical'
       ELSE 'Medical' END AS admissiontype
FROM admissions a LEFT JOIN f ON f.hadm_id = a.hadm_id AND f.rn = 1

SELECT s.icustay_id, COUNT(c.icustay_id)::BIGINT AS n_rows, MIN(c.charttime) AS first_chart,
  MAX(c.charttime) AS last_chart,
  COUNT(CASE WHEN c.charttime < s.intime THEN 1 END)::BIGINT AS before_intime,
  COUNT(CASE WHEN c.charttime > s.outtime THEN 1 END)::BIGINT AS after_outtime
FROM icustays s LEFT JOIN chartevents c ON c.icustay_id = s.icustay_id
GROUP BY s.icustay_id

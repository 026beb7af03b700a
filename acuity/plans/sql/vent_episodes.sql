-- uses: vent_events
SELECT icustay_id, ventnum::INTEGER AS ventnum, MIN(charttime) AS starttime, MAX(charttime) AS endtime
FROM (
  SELECT icustay_id, charttime,
         SUM(is_start) OVER (PARTITION BY icustay_id ORDER BY charttime
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ventnum
  FROM (
    SELECT icustay_id, charttime,
      CASE WHEN extubated = 1 THEN 0
           WHEN prev_time IS NULL THEN 1
           WHEN prev_ext = 1 THEN 1
           WHEN epoch(charttime) - epoch(prev_time) > 28800 THEN 1
           ELSE 0 END AS is_start
    FROM (
      SELECT icustay_id, charttime, extubated,
             LAG(charttime) OVER (PARTITION BY icustay_id ORDER BY charttime) AS prev_time,
             LAG(extubated) OVER (PARTITION BY icustay_id ORDER BY charttime) AS prev_ext
      FROM vent_events
      WHERE mechvent = 1 OR extubated = 1
    ) a
  ) b
) c
GROUP BY icustay_id, ventnum

WITH t AS (SELECT DISTINCT icustay_id, charttime FROM chartevents WHERE icustay_id IS NOT NULL),
g AS (SELECT icustay_id, charttime,
        CASE WHEN LAG(charttime) OVER w IS NULL
               OR epoch(charttime) - epoch(LAG(charttime) OVER w) > 28800 THEN 1 ELSE 0 END AS s
      FROM t WINDOW w AS (PARTITION BY icustay_id ORDER BY charttime)),
n AS (SELECT icustay_id, charttime,
        SUM(s) OVER (PARTITION BY icustay_id ORDER BY charttime ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
      FROM g)
SELECT icustay_id, session::INTEGER AS session, MIN(charttime) AS starttime, MAX(charttime) AS endtime,
       COUNT(*)::BIGINT AS n_times
FROM n GROUP BY icustay_id, session

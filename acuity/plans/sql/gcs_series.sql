-- uses: gcs_components
WITH p AS (
  SELECT g.*,
    LAG(charttime) OVER w AS pt, LAG(gcsmotor) OVER w AS pm, LAG(gcsverbal) OVER w AS pv,
    LAG(gcseyes) OVER w AS pe
  FROM gcs_components g
  WINDOW w AS (PARTITION BY icustay_id ORDER BY charttime)
), q AS (
  SELECT icustay_id, charttime, gcsmotor, gcsverbal, gcseyes, endotrachflag,
    CASE WHEN pt > charttime - INTERVAL 6 HOUR THEN pm END AS pm,
    CASE WHEN pt > charttime - INTERVAL 6 HOUR THEN pv END AS pv,
    CASE WHEN pt > charttime - INTERVAL 6 HOUR THEN pe END AS pe
  FROM p
)
SELECT icustay_id, charttime,
  CASE WHEN gcsverbal = 0 OR (gcsverbal IS NULL AND pv = 0) THEN 15.0
       WHEN pv = 0 THEN coalesce(gcsmotor, 6) + coalesce(gcsverbal, 5) + coalesce(gcseyes, 4)
       ELSE coalesce(gcsmotor, pm, 6) + coalesce(gcsverbal, pv, 5) + coalesce(gcseyes, pe, 4)
  END::DOUBLE AS gcs,
  coalesce(gcsmotor, pm) AS gcsmotor, coalesce(gcsverbal, pv) AS gcsverbal,
  coalesce(gcseyes, pe) AS gcseyes, endotrachflag
FROM q

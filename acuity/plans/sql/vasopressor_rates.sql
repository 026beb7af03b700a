-- uses: stay_weight
WITH cv AS (
  SELECT s.icustay_id,
    MAX(CASE WHEN i.itemid = 30047 THEN CASE WHEN w.weight <> 0 THEN i.rate / w.weight END
             WHEN i.itemid = 30120 THEN i.rate END) AS norepinephrine,
    MAX(CASE WHEN i.itemid = 30044 THEN CASE WHEN w.weight <> 0 THEN i.rate / w.weight END
             WHEN i.itemid IN (30119, 30309) THEN i.rate END) AS epinephrine,
    MAX(CASE WHEN i.itemid IN (30043, 30307) THEN i.rate END) AS dopamine,
    MAX(CASE WHEN i.itemid IN (30042, 30306) THEN i.rate END) AS dobutamine
  FROM icustays s
  JOIN inputevents_cv i ON i.icustay_id = s.icustay_id
  LEFT JOIN stay_weight w ON w.icustay_id = s.icustay_id
  WHERE i.itemid IN (30047, 30120, 30044, 30119, 30309, 30043, 30307, 30042, 30306)
    AND i.rate IS NOT NULL
    AND i.charttime >= s.intime AND i.charttime <= s.intime + INTERVAL 24 HOUR
  GROUP BY s.icustay_id
), mv AS (
  SELECT s.icustay_id,
    MAX(CASE WHEN i.itemid = 221906 THEN i.rate END) AS norepinephrine,
    MAX(CASE WHEN i.itemid = 221289 THEN i.rate END) AS epinephrine,
    MAX(CASE WHEN i.itemid = 221662 THEN i.rate END) AS dopamine,
    MAX(CASE WHEN i.itemid = 221653 THEN i.rate END) AS dobutamine
  FROM icustays s JOIN inputevents_mv i ON i.icustay_id = s.icustay_id
  WHERE i.itemid IN (221906, 221289, 221662, 221653) AND i.rate IS NOT NULL
    AND (i.statusdescription IS NULL OR i.statusdescription <> 'Rewritten')
    AND i.starttime >= s.intime AND i.starttime <= s.intime + INTERVAL 24 HOUR
  GROUP BY s.icustay_id
)
SELECT s.icustay_id,
  coalesce(cv.norepinephrine, mv.norepinephrine) AS rate_norepinephrine,
  coalesce(cv.epinephrine, mv.epinephrine) AS rate_epinephrine,
  coalesce(cv.dopamine, mv.dopamine) AS rate_dopamine,
  coalesce(cv.dobutamine, mv.dobutamine) AS rate_dobutamine
FROM icustays s LEFT JOIN cv ON cv.icustay_id = s.icustay_id LEFT JOIN mv ON mv.icustay_id = s.icustay_id

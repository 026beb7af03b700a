-- uses: blood_gas_first_day, oxygen_series
WITH terms (input, weight, mean, missing) AS (VALUES  -- a missing input counts as its mean, plus an offset
  ('spo2', -0.15356, 97.49420, 0.13429),
  ('fio2_chartevents', 0.00621, 51.49550, -0.24958),
  ('hemoglobin', 0.10559, 10.32307, 0.05954),
  ('so2', 0.13251, 93.66539, -0.23172),
  ('pco2', -0.01511, 42.08866, -0.01630),
  ('fio2', 0.01480, 63.97836, -0.31142),
  ('aado2', -0.00200, 442.21186, -0.01328),
  ('bicarbonate', -0.03220, 22.96894, -0.06535),
  ('totalco2', 0.05384, 24.72632, -0.01405),
  ('lactate', 0.08202, 3.06436, 0.06038),
  ('ph', 0.10956, 7.36233, -0.00617),
  ('o2flow', 0.00848, 7.59362, -0.35803)),
gas AS (SELECT * FROM blood_gas_first_day WHERE po2 IS NOT NULL),
s AS (
  SELECT g.icustay_id, g.charttime,
    (SELECT o.value FROM oxygen_series o
      WHERE o.series = 'spo2' AND o.icustay_id = g.icustay_id
        AND o.charttime >= g.charttime - INTERVAL 2 HOUR AND o.charttime <= g.charttime
      ORDER BY o.charttime DESC, o.value DESC NULLS LAST LIMIT 1) AS spo2,
    (SELECT o.value FROM oxygen_series o
      WHERE o.series = 'fio2' AND o.icustay_id = g.icustay_id
        AND o.charttime >= g.charttime - INTERVAL 4 HOUR AND o.charttime <= g.charttime
      ORDER BY o.charttime DESC, o.value DESC NULLS LAST LIMIT 1) AS fio2_chartevents
  FROM gas g
),
inputs AS (
  SELECT gas.*, s.spo2, s.fio2_chartevents FROM gas JOIN s USING (icustay_id, charttime)
),
readings AS (
  SELECT icustay_id, charttime, spo2::DOUBLE AS spo2, fio2_chartevents::DOUBLE AS fio2_chartevents,
    COLUMNS(['hemoglobin', 'so2', 'pco2', 'fio2', 'aado2', 'bicarbonate', 'totalco2', 'lactate', 'ph', 'o2flow'])::DOUBLE
  FROM inputs
),
long AS (
  FROM readings UNPIVOT INCLUDE NULLS (
    value FOR input IN (COLUMNS(* EXCLUDE (icustay_id, charttime))))
),
evidence AS (
  SELECT icustay_id, charttime,
    sum(weight * coalesce(value, mean) + CASE WHEN value IS NULL THEN missing ELSE 0 END) AS total
  FROM long JOIN terms USING (input) GROUP BY ALL
)
SELECT icustay_id, charttime, specimen, po2, spo2, fio2_chartevents,
  1 / (1 + exp(0.02544 - 0.04598 * po2 - total)) AS specimen_prob
FROM inputs JOIN evidence USING (icustay_id, charttime)

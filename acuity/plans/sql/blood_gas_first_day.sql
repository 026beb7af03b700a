WITH g AS (
  SELECT s.subject_id, s.hadm_id, s.icustay_id, le.charttime, le.itemid, le.value,
    CASE WHEN le.valuenum <= 0 THEN NULL
         WHEN le.itemid = 50810 AND le.valuenum > 100 THEN NULL
         WHEN le.itemid = 50816 AND le.valuenum > 100 THEN NULL
         WHEN le.itemid = 50817 AND le.valuenum > 100 THEN NULL
         WHEN le.itemid = 50815 AND le.valuenum > 70 THEN NULL
         WHEN le.itemid = 50821 AND le.valuenum > 800 THEN NULL
         ELSE le.valuenum END AS v
  FROM icustays s
  JOIN labevents le ON le.subject_id = s.subject_id AND le.hadm_id = s.hadm_id
  WHERE le.charttime >= s.intime - INTERVAL 6 HOUR AND le.charttime <= s.intime + INTERVAL 24 HOUR
    AND (le.itemid BETWEEN 50800 AND 50828 OR le.itemid = 51545)
), p AS (
  SELECT subject_id, hadm_id, icustay_id, charttime,
    MAX(CASE WHEN itemid = 50800 THEN value END) AS specimen,
    MAX(CASE WHEN itemid = 50801 THEN v END) AS aado2,
    MAX(CASE WHEN itemid = 50802 THEN v END) AS baseexcess,
    MAX(CASE WHEN itemid = 50803 THEN v END) AS bicarbonate,
    MAX(CASE WHEN itemid = 50804 THEN v END) AS totalco2,
    MAX(CASE WHEN itemid = 50805 THEN v END) AS carboxyhemoglobin,
    MAX(CASE WHEN itemid = 50806 THEN v END) AS chloride,
    MAX(CASE WHEN itemid = 50808 THEN v END) AS calcium,
    MAX(CASE WHEN itemid = 50809 THEN v END) AS glucose,
    MAX(CASE WHEN itemid = 50810 THEN v END) AS hematocrit,
    MAX(CASE WHEN itemid = 50811 THEN v END) AS hemoglobin,
    MAX(CASE WHEN itemid = 50812 THEN v END) AS intubated,
    MAX(CASE WHEN itemid = 50813 THEN v END) AS lactate,
    MAX(CASE WHEN itemid = 50814 THEN v END) AS methemoglobin,
    MAX(CASE WHEN itemid = 50815 THEN v END) AS o2flow,
    MAX(CASE WHEN itemid = 50816 THEN v END) AS fio2,
    MAX(CASE WHEN itemid = 50817 THEN v END) AS so2,
    MAX(CASE WHEN itemid = 50818 THEN v END) AS pco2,
    MAX(CASE WHEN itemid = 50819 THEN v END) AS peep,
    MAX(CASE WHEN itemid = 50820 THEN v END) AS ph,
    MAX(CASE WHEN itemid = 50821 THEN v END) AS po2,
    MAX(CASE WHEN itemid = 50822 THEN v END) AS potassium,
    MAX(CASE WHEN itemid = 50823 THEN v END) AS requiredo2,
    MAX(CASE WHEN itemid = 50824 THEN v END) AS sodium,
    MAX(CASE WHEN itemid = 50825 THEN v END) AS temperature,
    MAX(CASE WHEN itemid = 50826 THEN v END) AS tidalvolume,
    MAX(CASE WHEN itemid = 50827 THEN v END) AS ventilationrate,
    MAX(CASE WHEN itemid = 50828 THEN v END) AS ventilator
  FROM g GROUP BY subject_id, hadm_id, icustay_id, charttime
)
SELECT s.subject_id, s.hadm_id, s.icustay_id, p.charttime, p.specimen, p.aado2, p.baseexcess,
  p.bicarbonate, p.totalco2, p.carboxyhemoglobin, p.chloride, p.calcium, p.glucose,
  p.hematocrit, p.hemoglobin, p.intubated, p.lactate, p.methemoglobin, p.o2flow, p.fio2, p.so2,
  p.pco2, p.peep, p.ph, p.po2, p.potassium, p.requiredo2, p.sodium, p.temperature,
  p.tidalvolume, p.ventilationrate, p.ventilator
FROM icustays s LEFT JOIN p ON p.icustay_id = s.icustay_id

-- uses: blood_gas_first_day, specimen_probability
SELECT g.subject_id, g.hadm_id, g.icustay_id, g.charttime, g.specimen,
  coalesce(g.specimen, 'ART') AS specimen_pred, p.specimen_prob, p.spo2, p.fio2_chartevents,
  coalesce(g.fio2, p.fio2_chartevents) / 100 * 713 - g.pco2 / 0.8 - g.po2 AS aado2_calc,
  CASE WHEN coalesce(g.fio2, p.fio2_chartevents) <> 0
       THEN 100 * g.po2 / coalesce(g.fio2, p.fio2_chartevents) END AS pao2fio2,
  g.aado2, g.baseexcess, g.bicarbonate, g.totalco2, g.carboxyhemoglobin, g.chloride, g.calcium,
  g.glucose, g.hematocrit, g.hemoglobin, g.intubated, g.lactate, g.methemoglobin, g.o2flow,
  g.fio2, g.so2, g.pco2, g.peep, g.ph, g.po2, g.potassium, g.requiredo2, g.sodium,
  g.temperature, g.tidalvolume, g.ventilationrate, g.ventilator
FROM specimen_probability p
JOIN blood_gas_first_day g ON g.icustay_id = p.icustay_id AND g.charttime = p.charttime
WHERE g.specimen = 'ART' OR p.specimen_prob > 0.75

-- uses: chart_ingest
SELECT c.icustay_id, c.charttime AS t, TRUE AS carevue_only, 'chart_cv' AS kind
FROM chart_ingest c
WHERE (c.itemid IN (146, 147, 148, 149, 150, 151, 152) AND c.value IS NOT NULL AND c.value <> '')
   OR (c.itemid IN (229, 235, 241, 247, 253, 259, 265, 271) AND c.value = 'Dialysis Line')
   OR (c.itemid = 582 AND c.value IN ('CAVH Start', 'CAVH D/C', 'CVVHD Start', 'CVVHD D/C',
                                      'Hemodialysis st', 'Hemodialysis end'))
UNION ALL
SELECT c.icustay_id, c.charttime, FALSE, 'chart_mv'
FROM chart_ingest c
WHERE c.itemid IN (225126, 226118, 227357, 225725, 226499, 224154, 225810, 227639, 225183, 227438,
                   224191, 225806, 225807, 228004, 228005, 228006, 224144, 224145, 224149, 224150,
                   224151, 224152, 224153, 224404, 224406, 226457)
  AND c.valuenum > 0
UNION ALL
SELECT icustay_id, starttime, FALSE, 'input_mv' FROM inputevents_mv
WHERE itemid IN (227536, 227525) AND amount > 0
UNION ALL
SELECT icustay_id, starttime, FALSE, 'procedure_mv' FROM procedureevents_mv
WHERE itemid IN (225441, 225802, 225803, 225805, 224270, 225809, 225955, 225436)

-- uses: vent_events, vent_episodes
SELECT i.subject_id, i.hadm_id, i.icustay_id,
  coalesce(sum(CASE WHEN e.icustay_id IS NOT NULL THEN greatest(0, epoch(least(e.endtime, i.intime + INTERVAL 24 HOUR))
                           - epoch(greatest(e.starttime, i.intime))) END), 0)::DOUBLE / 3600 AS vent_hours
FROM icustays i LEFT JOIN vent_episodes e ON e.icustay_id = i.icustay_id
GROUP BY i.subject_id, i.hadm_id, i.icustay_id

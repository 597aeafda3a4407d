SELECT station_id, observation_date, count(DISTINCT call_id) AS attempts,
       max(replied_at) AS last_attempt_at,
       last(coalesce(fault, 'omitted') ORDER BY replied_at, call_id) AS last_outcome
FROM requests
JOIN judged_calls USING (call_id)
ANTI JOIN accepted_items USING (station_id, observation_date)
ANTI JOIN weather_narratives USING (station_id, observation_date)
WHERE station_id IS NOT NULL AND observation_date IS NOT NULL
GROUP BY ALL

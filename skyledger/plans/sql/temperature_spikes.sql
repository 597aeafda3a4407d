SELECT station_id, t.observation_date, measure_name,
       CASE WHEN t.value_c - greatest(p.value_c, n.value_c) > 14.95 THEN 'up'
            WHEN least(p.value_c, n.value_c) - t.value_c > 14.95 THEN 'down' END AS direction,
       t.value_c, p.value_c AS previous_c, n.value_c AS next_c
FROM temperatures t
JOIN temperatures p USING (station_id, measure_name)
JOIN temperatures n USING (station_id, measure_name)
WHERE p.observation_date = t.observation_date - 1 AND n.observation_date = t.observation_date + 1
  AND direction IS NOT NULL

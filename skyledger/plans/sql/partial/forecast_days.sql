-- The days for which a high is forecast.
SELECT station_id, d.observation_date, d.tmax_c AS actual_c, p.tmax_c AS previous_c
FROM history_days d JOIN history_days p USING (station_id)
WHERE p.observation_date = d.observation_date - 1 AND year(d.observation_date) = 2025
  AND d.tmax_c BETWEEN -80 AND 60 AND p.tmax_c BETWEEN -80 AND 60

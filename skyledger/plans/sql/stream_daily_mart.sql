SELECT m.*, last_received_at
FROM mart_daily_weather m
JOIN (SELECT station_id, observation_date, max(received_at) AS last_received_at
      FROM enriched_history WHERE is_quality_valid GROUP BY ALL)
USING (station_id, observation_date)

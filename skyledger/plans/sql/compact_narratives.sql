SELECT coalesce(d.city, min(n.city) OVER (PARTITION BY station_id, observation_date)) AS city,
       station_id, observation_date, narrative, model_name, generated_at
FROM weather_narratives n JOIN station_days d USING (station_id, observation_date)
QUALIFY row_number() OVER (PARTITION BY station_id, observation_date
                           ORDER BY generated_at DESC, model_name, narrative) = 1

SELECT station_id[1:2] AS country_code, year(observation_date)::INTEGER AS year,
       row_number() OVER (PARTITION BY station_id[1:2], year(observation_date)
                          ORDER BY precipitation_mm DESC, observation_date, station_id)::INTEGER AS place,
       station_id, city, observation_date, precipitation_mm
FROM station_days
WHERE precipitation_mm > 0
QUALIFY place <= 10

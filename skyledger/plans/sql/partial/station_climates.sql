-- The traits by which stations are clustered.
SELECT station_id, avg((tmax_c + tmin_c) / 2) AS mean_temperature_c,
       stddev_pop((tmax_c + tmin_c) / 2) AS temperature_sd_c,
       avg(precipitation_mm) AS mean_precipitation_mm
FROM station_days
WHERE tmax_c BETWEEN -80 AND 60 AND tmin_c BETWEEN -80 AND 60 AND precipitation_mm >= 0
GROUP BY ALL HAVING count(*) >= 180

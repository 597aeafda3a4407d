SELECT floor(latitude)::INTEGER AS cell_lat, floor(longitude)::INTEGER AS cell_lon, month,
       count(*) AS station_count, avg(mean_c) AS mean_temperature_c
FROM (SELECT station_id, date_trunc('month', observation_date)::DATE AS month,
             avg((tmax_c + tmin_c) / 2) AS mean_c
      FROM station_days
      WHERE tmax_c BETWEEN -80 AND 60 AND tmin_c BETWEEN -80 AND 60
      GROUP BY ALL HAVING count(*) >= 15)
JOIN sites USING (station_id)
GROUP BY ALL

SELECT station_id, date_trunc('month', observation_date)::DATE AS month,
       count(*)::INTEGER AS day_count,
       avg(tmax_c) AS mean_tmax_c, avg(tmin_c) AS mean_tmin_c,
       avg(avg_wind_speed_ms) AS mean_wind_ms,
       max(tmax_c) AS highest_tmax_c, min(tmin_c) AS lowest_tmin_c,
       max(snow_depth_mm) AS max_snow_depth_mm,
       sum(precipitation_mm) AS total_precipitation_mm, sum(snowfall_mm) AS total_snowfall_mm,
       (count(*) FILTER (precipitation_mm >= 1))::INTEGER AS wet_days,
       (count(*) FILTER (tmin_c < 0))::INTEGER AS frost_days
FROM station_days
GROUP BY ALL

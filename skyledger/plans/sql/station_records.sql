WITH compared AS (
    SELECT *, count(*) OVER book AS days,
           CASE record_name WHEN 'lowest_tmin' THEN min(value) OVER book
                            ELSE max(value) OVER book END AS record_value
    FROM history_days
    UNPIVOT (value FOR record_name IN (
        tmax_c AS highest_tmax, tmin_c AS lowest_tmin, precipitation_mm AS most_precipitation,
        snowfall_mm AS most_snowfall, snow_depth_mm AS deepest_snow,
        avg_wind_speed_ms AS strongest_wind))
    WHERE CASE WHEN record_name IN ('highest_tmax', 'lowest_tmin') THEN value BETWEEN -80 AND 60
               ELSE value >= 0 END
    WINDOW book AS (PARTITION BY station_id, record_name)
)
SELECT station_id, record_name, record_value, min(observation_date) AS first_date,
       max(observation_date) AS last_date, count(*)::INTEGER AS times_reached,
       min(days)::INTEGER AS days_compared
FROM compared
WHERE value = record_value
GROUP BY ALL

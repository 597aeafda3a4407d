SELECT station_id,
       CASE WHEN latitude < 0 THEN make_date(year(observation_date), 1, 1)
            WHEN month(observation_date) >= 7 THEN make_date(year(observation_date), 7, 1)
            ELSE make_date(year(observation_date) - 1, 7, 1) END AS season_start,
       sum(snowfall_mm) FILTER (snowfall_mm >= 0) AS total_snowfall_mm,
       max(snow_depth_mm) FILTER (snow_depth_mm >= 0) AS max_depth_mm,
       (count(*) FILTER (snowfall_mm > 0))::INTEGER AS snowfall_days,
       min(observation_date) FILTER (snowfall_mm > 0) AS first_snowfall,
       max(observation_date) FILTER (snowfall_mm > 0) AS last_snowfall,
       (count(*) FILTER (snow_depth_mm >= 10))::INTEGER AS cover_days
FROM history_days LEFT JOIN sites USING (station_id)
WHERE snowfall_mm >= 0 OR snow_depth_mm >= 0
GROUP BY ALL

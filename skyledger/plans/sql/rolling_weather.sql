SELECT station_id, observation_date,
       avg(tmax_c) OVER (series RANGE INTERVAL 6 DAYS PRECEDING) AS mean_tmax_7d_c,
       sum(precipitation_mm) OVER (series RANGE INTERVAL 29 DAYS PRECEDING) AS precipitation_30d_mm,
       (count(precipitation_mm) OVER (series RANGE INTERVAL 29 DAYS PRECEDING))::INTEGER
           AS precipitation_days_30d,
       tmax_c - max(tmax_c) OVER (
           series RANGE BETWEEN INTERVAL 1 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
           AS tmax_change_c,
       (observation_date - max(observation_date) FILTER (precipitation_mm >= 1) OVER series)::INTEGER
           AS days_since_wet
FROM station_days
WINDOW series AS (PARTITION BY station_id ORDER BY observation_date)

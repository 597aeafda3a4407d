SELECT city, observation_date, count(*) AS station_count,
       avg(COLUMNS(* EXCLUDE (city, station_id, observation_date))),
       first(station_id ORDER BY tmax_c DESC, station_id) FILTER (tmax_c IS NOT NULL)
           AS warmest_station_id
FROM (SELECT DISTINCT * EXCLUDE (station_name) FROM mart_daily_weather WHERE city IS NOT NULL)
GROUP BY city, observation_date

WITH rebuilt AS (
    SELECT e.city, e.station_id, e.station_name, o.obs_date AS observation_date,
           max(value * scale_factor) FILTER (e.element = 'TMAX') AS tmax_c,
           max(value * scale_factor) FILTER (e.element = 'TMIN') AS tmin_c,
           max(value * scale_factor) FILTER (e.element = 'TAVG') AS tavg_c,
           max(value * scale_factor) FILTER (e.element = 'PRCP') AS precipitation_mm,
           max(value * scale_factor) FILTER (e.element = 'SNOW') AS snowfall_mm,
           max(value * scale_factor) FILTER (e.element = 'SNWD') AS snow_depth_mm,
           max(value * scale_factor) FILTER (e.element = 'AWND') AS avg_wind_speed_ms
    FROM (SELECT *, try_cast(obs_value AS INTEGER) AS value FROM merged_observations) o
    JOIN int_station_elements e
      ON e.station_id = trim(o.station_id, ' ') AND e.element = nullif(trim(o.element, ' '), '')
     AND year(o.obs_date) BETWEEN e.first_year AND e.last_year
    LEFT JOIN element_metadata catalog ON catalog.element = e.element
    WHERE year(o.obs_date) IN (2024, 2025) AND coalesce(trim(o.qflag, ' '), '') = ''
    GROUP BY ALL
)
SELECT CASE WHEN count(*) OVER same_key = 2 THEN 'updated'
            WHEN is_new THEN 'inserted' ELSE 'deleted' END AS change_type,
       * EXCLUDE (is_new)
FROM (SELECT true AS is_new, * FROM (FROM rebuilt EXCEPT FROM mart_daily_weather)
      UNION ALL
      SELECT false, * FROM (FROM mart_daily_weather EXCEPT FROM rebuilt))
WINDOW same_key AS (PARTITION BY city, station_id, station_name, observation_date)
QUALIFY is_new OR change_type = 'deleted'

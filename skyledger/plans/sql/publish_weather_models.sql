SELECT 'stg_observations' AS model_name, 'staging' AS layer, count(*) AS row_count,
       count(DISTINCT station_id) AS station_count
FROM stg_observations
UNION ALL SELECT 'stg_stations', 'staging', count(*), count(DISTINCT station_id)
FROM stg_stations
UNION ALL SELECT 'stg_inventory', 'staging', count(*), count(DISTINCT station_id)
FROM stg_inventory
UNION ALL SELECT 'stg_configured_stations', 'staging', count(*), count(DISTINCT station_id)
FROM stg_configured_stations
UNION ALL SELECT 'int_target_stations', 'intermediate', count(*), count(DISTINCT station_id)
FROM int_target_stations
UNION ALL SELECT 'int_station_elements', 'intermediate', count(*), count(DISTINCT station_id)
FROM int_station_elements
UNION ALL SELECT 'int_weather_observations', 'intermediate', count(*), count(DISTINCT station_id)
FROM int_weather_observations
UNION ALL SELECT 'mart_daily_weather', 'mart', count(*), count(DISTINCT station_id)
FROM mart_daily_weather

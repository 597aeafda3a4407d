SELECT model_name, column_name, station_id, date_trunc('month', day)::DATE AS month,
       count(*) AS row_count
FROM (SELECT 'stg_observations' AS model_name, station_id, observation_date AS day,
             COLUMNS(['station_id', 'observation_date', 'element']) IS NULL AS 'no_\0'
      FROM stg_observations
      UNION ALL BY NAME
      SELECT 'stg_stations' AS model_name, station_id, station_id IS NULL AS no_station_id
      FROM stg_stations
      UNION ALL BY NAME
      SELECT 'stg_inventory' AS model_name, station_id,
             COLUMNS(['station_id', 'element']) IS NULL AS 'no_\0'
      FROM stg_inventory
      UNION ALL BY NAME
      SELECT 'stg_configured_stations' AS model_name, station_id,
             COLUMNS(['city', 'station_id']) IS NULL AS 'no_\0'
      FROM stg_configured_stations
      UNION ALL BY NAME
      SELECT 'int_target_stations' AS model_name, station_id,
             COLUMNS(['city', 'station_id', 'station_name']) IS NULL AS 'no_\0'
      FROM int_target_stations
      UNION ALL BY NAME
      SELECT 'int_station_elements' AS model_name, station_id,
             COLUMNS(['station_id', 'element']) IS NULL AS 'no_\0'
      FROM int_station_elements
      UNION ALL BY NAME
      SELECT 'int_weather_observations' AS model_name, station_id, observation_date AS day,
             COLUMNS(['city', 'station_id', 'observation_date', 'element', 'raw_value',
                      'is_quality_valid']) IS NULL AS 'no_\0'
      FROM int_weather_observations
      UNION ALL BY NAME
      SELECT 'mart_daily_weather' AS model_name, station_id, observation_date AS day,
             COLUMNS(['city', 'station_id', 'observation_date']) IS NULL AS 'no_\0'
      FROM mart_daily_weather)
UNPIVOT (is_null FOR column_name IN (
    no_city AS city, no_station_id AS station_id, no_station_name AS station_name,
    no_observation_date AS observation_date, no_element AS element, no_raw_value AS raw_value,
    no_is_quality_valid AS is_quality_valid))
WHERE is_null
GROUP BY ALL

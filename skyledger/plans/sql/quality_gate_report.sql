SELECT model_name, check_name, column_name, failures, failures = 0 AS passed
FROM (
    SELECT model_name, 'not_null' AS check_name, column_name, failures
    FROM (SELECT 'stg_observations' AS model_name,
                 count(*) - count(COLUMNS(['station_id', 'observation_date', 'element']))
          FROM stg_observations
          UNION ALL BY NAME
          SELECT 'stg_stations' AS model_name, count(*) - count(COLUMNS(['station_id']))
          FROM stg_stations
          UNION ALL BY NAME
          SELECT 'stg_inventory' AS model_name, count(*) - count(COLUMNS(['station_id', 'element']))
          FROM stg_inventory
          UNION ALL BY NAME
          SELECT 'stg_configured_stations' AS model_name,
                 count(*) - count(COLUMNS(['city', 'station_id']))
          FROM stg_configured_stations
          UNION ALL BY NAME
          SELECT 'int_target_stations' AS model_name,
                 count(*) - count(COLUMNS(['city', 'station_id', 'station_name']))
          FROM int_target_stations
          UNION ALL BY NAME
          SELECT 'int_station_elements' AS model_name,
                 count(*) - count(COLUMNS(['station_id', 'element']))
          FROM int_station_elements
          UNION ALL BY NAME
          SELECT 'int_weather_observations' AS model_name,
                 count(*) - count(COLUMNS(['city', 'station_id', 'observation_date', 'element',
                                           'raw_value', 'is_quality_valid']))
          FROM int_weather_observations
          UNION ALL BY NAME
          SELECT 'mart_daily_weather' AS model_name,
                 count(*) - count(COLUMNS(['city', 'station_id', 'observation_date']))
          FROM mart_daily_weather)
    UNPIVOT (failures FOR column_name IN (
        city, station_id, station_name, observation_date, element, raw_value, is_quality_valid))
    UNION ALL
    SELECT model_name, 'unique', 'station_id', count(station_id)
    FROM (SELECT unnest(['stg_stations', 'stg_configured_stations', 'int_target_stations'])
                     AS model_name)
    LEFT JOIN repeated_ids USING (model_name)
    GROUP BY model_name
    UNION ALL
    SELECT 'int_weather_observations', check_name, 'normalized_value', count(station_id)
    FROM (SELECT unnest(['temperature_range', 'non_negative_precipitation']) AS check_name)
    LEFT JOIN out_of_range USING (check_name)
    GROUP BY check_name
)

SELECT 'raw_observations' AS table_name, count(*) AS row_count,
       count(DISTINCT station_id) AS distinct_keys
FROM loaded_observations
UNION ALL SELECT 'raw_stations', count(*), count(DISTINCT station_id) FROM raw_stations
UNION ALL SELECT 'raw_inventory', count(*), count(DISTINCT station_id) FROM raw_inventory
UNION ALL SELECT 'raw_countries', count(*), count(DISTINCT country_code) FROM raw_countries
UNION ALL SELECT 'configured_stations', count(*), count(DISTINCT station_id) FROM configured_stations
UNION ALL SELECT 'element_metadata', count(*), count(DISTINCT element) FROM element_metadata
UNION ALL SELECT 'quality_flag_metadata', count(*), count(DISTINCT quality_flag)
          FROM quality_flag_metadata

-- The models on which the other statements in this folder build, as common table expressions.
WITH
parsed_lines AS (
    SELECT file_name, line_no, line,
           f[1] AS station_id,
           try_strptime(regexp_extract(f[2], '^[0-9]{8}$'), '%Y%m%d')::DATE AS obs_date,
           f[3] AS element,
           try_cast(regexp_extract(f[4], '^ *([-+]?[0-9]+) *$', 1) AS BIGINT) AS obs_value,
           nullif(f[5], '') AS mflag, nullif(f[6], '') AS qflag,
           nullif(f[7], '') AS sflag, nullif(f[8], '') AS obs_time,
           CASE WHEN obs_date IS NULL OR year(obs_date) = 0 THEN 'bad_date'
                WHEN year(obs_date) NOT IN (2024, 2025) THEN 'outside_window'
                WHEN len(f) >= 4 AND obs_value IS NULL THEN 'bad_value'
                WHEN len(f) < 8 THEN 'too_few_fields'
                ELSE 'loaded' END AS outcome
    FROM (SELECT *, string_split(line, ',') AS f FROM observation_lines)
    WHERE file_name IN (SELECT station_id || '.csv.gz' FROM configured_stations)
      AND NOT regexp_full_match(line, '[\s\v\pZ]*')
),
loaded_observations AS (
    SELECT * EXCLUDE (file_name, line_no, line, outcome) FROM parsed_lines WHERE outcome = 'loaded'
),
received_readings AS (
    SELECT trim(station_id, ' ') AS station_id,
           obs_date AS observation_date,
           nullif(trim(element, ' '), '') AS element,
           try_cast(obs_value AS INTEGER) AS raw_value,
           nullif(trim(mflag, ' '), '') AS measurement_flag,
           nullif(trim(qflag, ' '), '') AS quality_flag,
           nullif(trim(sflag, ' '), '') AS source_flag,
           nullif(trim(obs_time, ' '), '') AS observation_time,
           received_at
    FROM raw_observations
),
readings AS (SELECT * EXCLUDE (received_at) FROM received_readings),
stg_observations AS (
    SELECT * FROM readings WHERE observation_date BETWEEN DATE '2024-01-01' AND DATE '2025-12-31'
),
raw_stations AS (
    SELECT regexp_replace(COLUMNS(*), '^[\s\v\pZ]+|[\s\v\pZ]+$', '', 'g')
    FROM (SELECT line[1:11] AS station_id, line[13:20] AS latitude, line[22:30] AS longitude,
                 line[32:37] AS elevation, line[39:40] AS state, line[42:71] AS station_name,
                 line[73:75] AS gsn_flag, line[77:79] AS hcn_crn_flag, line[81:85] AS wmo_id
          FROM station_lines)
),
raw_inventory AS (
    SELECT regexp_replace(COLUMNS(*), '^[\s\v\pZ]+|[\s\v\pZ]+$', '', 'g')
    FROM (SELECT line[1:11] AS station_id, line[13:20] AS latitude, line[22:30] AS longitude,
                 line[32:35] AS element, line[37:40] AS first_year, line[42:45] AS last_year
          FROM inventory_lines)
),
raw_countries AS (
    SELECT regexp_replace(COLUMNS(*), '^[\s\v\pZ]+|[\s\v\pZ]+$', '', 'g')
    FROM (SELECT line[1:2] AS country_code, line[4:] AS country_name FROM country_lines)
),
stg_stations AS (
    SELECT station_id,
           try_cast(regexp_extract(latitude, '^[-+.0-9eE]+$') AS DOUBLE) AS latitude,
           try_cast(regexp_extract(longitude, '^[-+.0-9eE]+$') AS DOUBLE) AS longitude,
           try_cast(regexp_extract(elevation, '^[-+.0-9eE]+$') AS DOUBLE) AS elevation,
           nullif(state, '') AS province,
           station_name,
           nullif(gsn_flag, '') AS gsn_flag,
           nullif(hcn_crn_flag, '') AS hcn_crn_flag,
           nullif(wmo_id, '') AS wmo_id
    FROM raw_stations
),
stg_inventory AS (
    SELECT station_id,
           try_cast(regexp_extract(latitude, '^[-+.0-9eE]+$') AS DOUBLE) AS latitude,
           try_cast(regexp_extract(longitude, '^[-+.0-9eE]+$') AS DOUBLE) AS longitude,
           element,
           try_cast(regexp_extract(first_year, '^[-+]?[0-9]+$') AS INTEGER) AS first_year,
           try_cast(regexp_extract(last_year, '^[-+]?[0-9]+$') AS INTEGER) AS last_year
    FROM raw_inventory
),
stg_configured_stations AS (SELECT city, station_id FROM configured_stations),
int_target_stations AS (
    SELECT city, station_id, station_name, latitude, longitude, elevation, province, wmo_id
    FROM stg_configured_stations JOIN stg_stations USING (station_id)
),
int_station_elements AS (
    SELECT city, station_id, station_name, element, first_year, last_year
    FROM int_target_stations JOIN stg_inventory USING (station_id)
),
enriched_history AS (
    SELECT t.city, r.station_id, t.station_name, r.observation_date, r.element, r.raw_value,
           r.raw_value * catalog.scale_factor AS normalized_value,
           catalog.unit, catalog.description AS element_description,
           r.measurement_flag, r.quality_flag, r.source_flag, r.observation_time,
           (SELECT description FROM quality_flag_metadata f WHERE f.quality_flag = r.quality_flag)
               AS quality_issue,
           r.quality_flag IS NULL AS is_quality_valid,
           r.received_at
    FROM int_target_stations t
    JOIN int_station_elements offered USING (station_id)
    JOIN received_readings r
      ON r.station_id = t.station_id AND r.element = offered.element
     AND year(r.observation_date) BETWEEN offered.first_year AND offered.last_year
    LEFT JOIN element_metadata catalog ON catalog.element = r.element
),
int_weather_observations AS (
    SELECT * EXCLUDE (received_at) FROM enriched_history WHERE year(observation_date) IN (2024, 2025)
),
history_mart AS (
    SELECT city, station_id, station_name, observation_date,
           max(normalized_value) FILTER (element = 'TMAX') AS tmax_c,
           max(normalized_value) FILTER (element = 'TMIN') AS tmin_c,
           max(normalized_value) FILTER (element = 'TAVG') AS tavg_c,
           max(normalized_value) FILTER (element = 'PRCP') AS precipitation_mm,
           max(normalized_value) FILTER (element = 'SNOW') AS snowfall_mm,
           max(normalized_value) FILTER (element = 'SNWD') AS snow_depth_mm,
           max(normalized_value) FILTER (element = 'AWND') AS avg_wind_speed_ms
    FROM enriched_history
    WHERE is_quality_valid
    GROUP BY ALL
),
mart_daily_weather AS (SELECT * FROM history_mart WHERE year(observation_date) IN (2024, 2025)),
history_days AS (
    SELECT * FROM history_mart
    QUALIFY row_number() OVER (
        PARTITION BY station_id, observation_date ORDER BY city NULLS LAST, station_name) = 1
),
station_days AS (SELECT * FROM history_days WHERE year(observation_date) IN (2024, 2025)),
temperature_history AS (
    SELECT station_id, observation_date, measure_name, value_c
    FROM history_days UNPIVOT (value_c FOR measure_name IN (tmax_c, tmin_c))
),
temperatures AS (SELECT * FROM temperature_history WHERE year(observation_date) IN (2024, 2025)),
repeated_ids AS (
    SELECT model_name, station_id, count(*) AS row_count
    FROM (SELECT 'stg_stations' AS model_name, station_id FROM stg_stations
          UNION ALL SELECT 'stg_configured_stations', station_id FROM stg_configured_stations
          UNION ALL SELECT 'int_target_stations', station_id FROM int_target_stations)
    WHERE station_id IS NOT NULL
    GROUP BY ALL HAVING count(*) > 1
),
out_of_range AS (
    SELECT 'temperature_range' AS check_name, * FROM int_weather_observations
    WHERE element IN ('TMAX', 'TMIN', 'TAVG') AND (normalized_value < -80 OR normalized_value > 60)
    UNION ALL
    SELECT 'non_negative_precipitation', * FROM int_weather_observations
    WHERE element IN ('PRCP', 'SNOW', 'SNWD') AND normalized_value < 0
),
pending AS (
    SELECT * FROM station_days ANTI JOIN weather_narratives USING (station_id, observation_date)
),
sites AS (
    SELECT station_id, latitude, longitude, province
    FROM stg_stations
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    QUALIFY row_number() OVER (
        PARTITION BY station_id ORDER BY latitude, longitude, province NULLS LAST) = 1
),
-- Deliberately by brute force, as a yardstick for the grid searches.
site_distances AS (
    SELECT a.station_id, b.station_id AS neighbour_id,
           round(2 * 6371000 * asin(sqrt(least(1,
               pow(sin(radians(b.latitude - a.latitude) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(b.latitude))
               * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))))::INTEGER AS distance_m
    FROM sites a JOIN sites b ON a.station_id <> b.station_id
),
neighbours AS (
    SELECT station_id, neighbour_id,
           row_number() OVER (PARTITION BY station_id ORDER BY distance_m, neighbour_id)::INTEGER
               AS neighbour_rank,
           distance_m
    FROM site_distances
    WHERE distance_m <= 50000
      AND station_id IN (SELECT station_id FROM int_target_stations)
      AND neighbour_id IN (SELECT station_id FROM int_target_stations)
    QUALIFY neighbour_rank <= 10
),
neighbour_highs AS (
    SELECT n.station_id, n.neighbour_id, n.distance_m, d.observation_date, d.tmax_c AS neighbour_c
    FROM neighbours n JOIN station_days d ON d.station_id = n.neighbour_id
    WHERE d.tmax_c IS NOT NULL
),
delivery AS (
    SELECT * EXCLUDE (file_name, line_no, line, outcome) FROM parsed_lines WHERE outcome = 'loaded'
    QUALIFY row_number() OVER (PARTITION BY trim(station_id, ' '), obs_date, trim(element, ' ')
                               ORDER BY file_name DESC, line_no DESC) = 1
),
merged_observations AS (
    SELECT * EXCLUDE (delivered),
           CASE WHEN NOT delivered THEN 'kept'
                WHEN count(*) OVER same_key > 1 THEN 'updated'
                ELSE 'inserted' END AS origin
    FROM (SELECT * EXCLUDE (received_at), false AS delivered FROM raw_observations
          UNION ALL
          SELECT *, true FROM delivery)
    WINDOW same_key AS (PARTITION BY trim(station_id, ' '), obs_date, trim(element, ' '))
    QUALIFY delivered = bool_or(delivered) OVER same_key
),
judged_calls AS (
    SELECT *,
           CASE WHEN reply IS NULL THEN 'call_failed'
                WHEN json_type(document, '$.narratives') IS DISTINCT FROM 'ARRAY' THEN 'malformed'
                WHEN len([item FOR item IN json_extract(document, '$.narratives[*]')
                          IF json_type(item, ['city', 'station_id', 'observation_date', 'narrative'])
                             IS DISTINCT FROM ['VARCHAR', 'VARCHAR', 'VARCHAR', 'VARCHAR']]) > 0
                    THEN 'malformed' END AS fault
    FROM (SELECT *, CASE WHEN json_valid(reply) THEN reply END AS document FROM model_replies)
),
reply_items AS (
    SELECT call_id, model_name, replied_at, item_no::INTEGER AS item_no,
           item ->> 'city' AS city, item ->> 'station_id' AS station_id,
           item ->> 'observation_date' AS date_text, item ->> 'narrative' AS narrative
    FROM (SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS item_no
          FROM (SELECT call_id, model_name, replied_at,
                       json_extract(document, '$.narratives[*]') AS items
                FROM judged_calls WHERE fault IS NULL))
),
requests AS (
    SELECT DISTINCT * FROM (SELECT call_id, unnest(requested, recursive := true) FROM model_replies)
),
accepted_items AS (
    SELECT i.*, r.observation_date
    FROM reply_items i JOIN requests r USING (call_id, city, station_id)
    WHERE i.date_text = strftime(r.observation_date, '%Y-%m-%d')
),
judged_items AS (
    SELECT call_id, item_no, model_name, replied_at,
           CASE WHEN observation_date IS NULL THEN 'bad_date'
                WHEN NOT EXISTS (FROM accepted_items a
                                 WHERE a.call_id = i.call_id AND a.item_no = i.item_no)
                    THEN 'not_requested'
                WHEN item_no > min(item_no) OVER (PARTITION BY call_id, city, station_id, date_text)
                    THEN 'repeated' END AS reason,
           city, station_id, date_text, observation_date, narrative
    FROM (SELECT *, CASE WHEN date_text SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}' AND date_text > '0001'
                         THEN try_cast(date_text AS DATE) END AS observation_date
          FROM reply_items) i
    UNION ALL BY NAME
    SELECT call_id, 0 AS item_no, model_name, replied_at, fault AS reason
    FROM judged_calls WHERE fault IS NOT NULL
)

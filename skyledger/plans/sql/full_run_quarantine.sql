WITH scope AS (
    SELECT * FROM int_station_elements
    WHERE city IS NOT NULL AND station_id NOT IN (SELECT station_id FROM repeated_ids)
),
usable AS (
    SELECT *, raw_value * scale_factor AS value
    FROM (SELECT trim(station_id, ' ') AS station_id, obs_date AS observation_date,
                 trim(element, ' ') AS element, try_cast(obs_value AS INTEGER) AS raw_value
          FROM loaded_observations WHERE coalesce(trim(qflag, ' '), '') = '')
    LEFT JOIN element_metadata USING (element)
    WHERE element <> '' AND raw_value IS NOT NULL
      AND (element IN ('TMAX', 'TMIN', 'TAVG') AND value NOT BETWEEN -80 AND 60
           OR element IN ('PRCP', 'SNOW', 'SNWD') AND value < 0) IS NOT TRUE
)
SELECT *, NOT EXISTS (FROM weather_narratives n WHERE n.station_id = m.station_id
                      AND n.observation_date = m.observation_date) AS newly_narrated
FROM (SELECT city, station_id, station_name, observation_date,
             max(value) FILTER (element = 'TMAX') AS tmax_c,
             max(value) FILTER (element = 'TMIN') AS tmin_c,
             max(value) FILTER (element = 'TAVG') AS tavg_c,
             max(value) FILTER (element = 'PRCP') AS precipitation_mm,
             max(value) FILTER (element = 'SNOW') AS snowfall_mm,
             max(value) FILTER (element = 'SNWD') AS snow_depth_mm,
             max(value) FILTER (element = 'AWND') AS avg_wind_speed_ms
      FROM usable JOIN scope USING (station_id, element)
      WHERE year(observation_date) BETWEEN first_year AND last_year
      GROUP BY ALL) m

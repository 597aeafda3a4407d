SELECT m.*, extras.* EXCLUDE (station_id, observation_date)
FROM mart_daily_weather m
JOIN (SELECT station_id, observation_date,
             max(raw_value) FILTER (element = 'WSFG') * 0.1::DOUBLE AS peak_gust_ms,
             max(raw_value) FILTER (element = 'WDFG') * 1.0::DOUBLE AS gust_direction_deg,
             max(raw_value) FILTER (element = 'TOBS') * 0.1::DOUBLE AS tobs_c,
             max(raw_value) FILTER (element = 'WT01') * 1.0::DOUBLE AS fog_marker
      FROM int_weather_observations WHERE is_quality_valid GROUP BY ALL) extras
USING (station_id, observation_date)

SELECT row_number() OVER (
           ORDER BY observation_date, city NULLS LAST, station_id, station_name)::INTEGER AS record_no,
       * REPLACE (strftime(observation_date, '%Y-%m-%d') AS observation_date)
FROM mart_daily_weather ANTI JOIN weather_narratives USING (city, observation_date)
QUALIFY record_no <= 100

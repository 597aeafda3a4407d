-- The joins rule out nulls in the model's other required columns.
SELECT *, 'city' AS column_name FROM int_weather_observations WHERE city IS NULL
UNION ALL
SELECT *, 'raw_value' FROM int_weather_observations WHERE raw_value IS NULL

SELECT * FROM int_weather_observations

SELECT * FROM mart_daily_weather

SELECT * FROM raw_countries

SELECT * FROM raw_stations

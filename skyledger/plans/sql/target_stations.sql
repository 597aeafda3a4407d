SELECT * FROM int_target_stations

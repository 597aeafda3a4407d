SELECT * FROM int_station_elements

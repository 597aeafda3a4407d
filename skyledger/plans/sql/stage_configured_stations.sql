SELECT * FROM stg_configured_stations

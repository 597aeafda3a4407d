-- The days that get a template narrative.
SELECT * FROM station_days

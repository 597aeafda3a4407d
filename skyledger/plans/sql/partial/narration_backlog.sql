-- The days that are sent to a text model, in order.
SELECT * FROM pending WHERE city IS NOT NULL ORDER BY observation_date, city, station_id

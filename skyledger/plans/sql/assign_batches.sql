SELECT *, (record_no + 99) // 100 AS batch_no
FROM (SELECT * REPLACE (strftime(observation_date, '%Y-%m-%d') AS observation_date),
             row_number() OVER (ORDER BY observation_date, city, station_id) AS record_no
      FROM pending WHERE city IS NOT NULL)

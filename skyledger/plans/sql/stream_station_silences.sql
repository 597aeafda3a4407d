SELECT *, date_diff('microsecond', silent_since,
                    coalesce(resumed_at, (SELECT max(received_at) FROM raw_observations))) / 3.6e9
              AS silent_hours
FROM (SELECT station_id, received_at AS silent_since,
             lead(received_at) OVER (PARTITION BY station_id ORDER BY received_at) AS resumed_at
      FROM (SELECT DISTINCT station_id, received_at
            FROM received_readings SEMI JOIN configured_stations USING (station_id)))
WHERE silent_hours > 72

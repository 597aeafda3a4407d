SELECT station_id, previous + 1 AS gap_start, observation_date - 1 AS gap_end,
       (observation_date - previous - 1)::INTEGER AS gap_days
FROM (SELECT *, lag(observation_date) OVER (PARTITION BY station_id ORDER BY observation_date)
                    AS previous
      FROM station_days)
WHERE gap_days > 0

SELECT station_id, measure_name, min(observation_date) AS start_date,
       max(observation_date) AS end_date, count(*)::INTEGER AS day_count, min(value_c) AS value_c
FROM (SELECT t.*, count(*) FILTER (t.value_c IS DISTINCT FROM yesterday.value_c) OVER (
                 PARTITION BY t.station_id, t.measure_name ORDER BY t.observation_date) AS streak
      FROM temperatures t
      LEFT JOIN temperatures yesterday
        ON yesterday.station_id = t.station_id AND yesterday.measure_name = t.measure_name
       AND yesterday.observation_date = t.observation_date - 1)
GROUP BY station_id, measure_name, streak
HAVING count(*) >= 5

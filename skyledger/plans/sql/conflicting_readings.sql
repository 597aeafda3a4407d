SELECT *, latest_value < max_value AS latest_differs
FROM (SELECT station_id, observation_date, element,
             count(*) AS reading_count, count(DISTINCT raw_value) AS value_count,
             min(raw_value) AS min_value, max(raw_value) AS max_value,
             last(raw_value ORDER BY received_at, raw_value) AS latest_value
      FROM received_readings
      WHERE quality_flag IS NULL AND element IS NOT NULL AND raw_value IS NOT NULL
      GROUP BY ALL)
WHERE value_count > 1

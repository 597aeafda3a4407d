-- The highs and lows that get a suspect score.
SELECT station_id, observation_date, element, raw_value,
       count(quality_flag) > 0 AS is_flagged
FROM readings
WHERE element IN ('TMAX', 'TMIN') AND station_id <> '' AND raw_value IS NOT NULL
  AND year(observation_date) >= 2025
GROUP BY ALL

WITH due AS (
    SELECT DISTINCT station_id, element, day::DATE AS observation_date
    FROM int_station_elements
    JOIN element_metadata USING (element)
    JOIN generate_series(DATE '2024-01-01', DATE '2025-12-31', INTERVAL 1 DAY) AS calendar(day)
      ON year(day) BETWEEN first_year AND last_year
),
reported AS (
    SELECT station_id, element, observation_date,
           bool_or(quality_flag IS NULL AND raw_value IS NOT NULL) AS usable
    FROM readings GROUP BY ALL
)
SELECT station_id, element, date_trunc('month', observation_date)::DATE AS month,
       count(*)::INTEGER AS expected_days,
       (count(*) FILTER (usable))::INTEGER AS valid_days,
       (count(*) FILTER (NOT usable))::INTEGER AS unusable_days,
       (count(*) FILTER (usable IS NULL))::INTEGER AS missing_days,
       count(*) FILTER (usable) / count(*) AS completeness
FROM due LEFT JOIN reported USING (station_id, element, observation_date)
GROUP BY ALL

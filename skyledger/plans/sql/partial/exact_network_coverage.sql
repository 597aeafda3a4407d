-- The counts that the coverage sketches estimate.
SELECT element, coalesce(year::VARCHAR, 'all') AS period, count(*) AS readings,
       count(DISTINCT station_id) AS stations,
       count(DISTINCT (station_id, observation_date)) AS station_dates
FROM (SELECT *, year(observation_date) AS year FROM readings)
WHERE quality_flag IS NULL AND station_id <> '' AND element IS NOT NULL
GROUP BY element, ROLLUP (year)

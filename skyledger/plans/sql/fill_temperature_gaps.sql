WITH observed AS (
    SELECT station_id, observation_date, tmax_c AS high FROM station_days WHERE tmax_c IS NOT NULL
),
calendar AS (
    SELECT station_id, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE
               AS observation_date
    FROM (SELECT station_id, min(observation_date) AS first_day, max(observation_date) AS last_day
          FROM observed GROUP BY ALL)
),
borrowed AS (
    SELECT station_id, observation_date,
           sum(neighbour_c / pow(greatest(distance_m, 1000), 2))
               / sum(1 / pow(greatest(distance_m, 1000), 2)) AS high
    FROM neighbour_highs GROUP BY ALL
),
options AS (
    SELECT c.*, p.high AS earlier, n.high AS later, b.high AS borrowed,
           c.observation_date - p.observation_date AS step,
           n.observation_date - p.observation_date AS span
    FROM calendar c
    ASOF JOIN observed p ON p.station_id = c.station_id AND p.observation_date <= c.observation_date
    ASOF JOIN observed n ON n.station_id = c.station_id AND n.observation_date >= c.observation_date
    LEFT JOIN borrowed b ON b.station_id = c.station_id AND b.observation_date = c.observation_date
)
SELECT station_id, observation_date,
       CASE WHEN span = 0 THEN earlier
            WHEN span <= 4 THEN earlier + (later - earlier) * step / span
            ELSE borrowed END AS tmax_c,
       CASE WHEN span = 0 THEN 'observed' WHEN span <= 4 THEN 'interpolated'
            WHEN borrowed IS NOT NULL THEN 'neighbours' ELSE 'unfilled' END AS fill_method
FROM options

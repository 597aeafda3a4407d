WITH RECURSIVE heavy AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY observation_date, station_id) AS node
    FROM station_days WHERE precipitation_mm >= 20
),
links AS MATERIALIZED (
    SELECT a.node AS here, b.node AS there
    FROM (SELECT station_id, neighbour_id FROM neighbours
          UNION SELECT neighbour_id, station_id FROM neighbours
          UNION SELECT station_id, station_id FROM heavy) pairs
    JOIN heavy a ON a.station_id = pairs.station_id
    JOIN heavy b ON b.station_id = pairs.neighbour_id
    WHERE abs(a.observation_date - b.observation_date) <= 1
),
reach AS (
    SELECT node AS origin, node FROM heavy
    UNION
    SELECT origin, there FROM reach JOIN links ON here = node WHERE there > origin
)
SELECT min(observation_date) AS start_date, arg_min(station_id, node) AS first_station_id,
       max(observation_date) AS end_date, count(DISTINCT station_id) AS station_count,
       count(*) AS day_count, max(precipitation_mm) AS peak_mm, sum(precipitation_mm) AS total_mm
FROM heavy JOIN (SELECT node, min(origin) AS event FROM reach GROUP BY ALL) USING (node)
GROUP BY event

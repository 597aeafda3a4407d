WITH RECURSIVE links AS MATERIALIZED (SELECT * FROM site_distances WHERE distance_m <= 2000),
reach AS (
    SELECT station_id, station_id AS reached FROM sites
    UNION
    SELECT reach.station_id, links.neighbour_id
    FROM reach JOIN links ON links.station_id = reach.reached
)
SELECT station_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL

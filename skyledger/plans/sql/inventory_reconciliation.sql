WITH declared AS (
    SELECT station_id, element, min(first_year) AS declared_first, max(last_year) AS declared_last,
           true AS is_declared
    FROM stg_inventory GROUP BY ALL
),
observed AS (
    SELECT station_id, element,
           year(min(observation_date))::INTEGER AS observed_first,
           year(max(observation_date))::INTEGER AS observed_last,
           count(DISTINCT observation_date) FILTER (NOT covered) AS uncovered
    FROM (SELECT *, EXISTS (FROM stg_inventory i
                            WHERE i.station_id = r.station_id AND i.element = r.element
                              AND year(r.observation_date) BETWEEN first_year AND last_year) AS covered
          FROM readings r WHERE quality_flag IS NULL)
    GROUP BY ALL
)
SELECT station_id, element, declared_first, declared_last, observed_first, observed_last,
       coalesce(uncovered, 0) AS uncovered_days,
       CASE WHEN is_declared IS NULL THEN 'undeclared'
            WHEN observed_first IS NULL THEN 'unobserved'
            WHEN uncovered > 0 THEN 'uncovered' ELSE 'covered' END AS status
FROM declared FULL JOIN observed USING (station_id, element)
WHERE element <> '' AND station_id IN (SELECT station_id FROM int_target_stations)

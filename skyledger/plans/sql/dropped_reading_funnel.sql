SELECT station_id, outcome, count(*) AS reading_count
FROM (SELECT station_id,
             CASE WHEN year(observation_date) NOT IN (2024, 2025) THEN 'outside_window'
                  WHEN NOT EXISTS (FROM configured_stations c WHERE c.station_id = r.station_id)
                      THEN 'not_configured'
                  WHEN station_id NOT IN (SELECT station_id FROM stg_stations) THEN 'not_listed'
                  WHEN NOT EXISTS (FROM stg_inventory i
                                   WHERE i.station_id = r.station_id AND i.element = r.element)
                      THEN 'no_inventory'
                  WHEN NOT EXISTS (FROM stg_inventory i
                                   WHERE i.station_id = r.station_id AND i.element = r.element
                                     AND year(r.observation_date) BETWEEN first_year AND last_year)
                      THEN 'outside_years'
                  WHEN quality_flag IS NOT NULL THEN 'flagged'
                  WHEN element NOT IN (SELECT element FROM element_metadata) THEN 'uncatalogued'
                  WHEN raw_value IS NULL THEN 'no_value'
                  ELSE 'used' END AS outcome
      FROM readings r)
GROUP BY ALL

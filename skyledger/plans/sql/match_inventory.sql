SELECT station_id, element, * EXCLUDE (station_id, element),
       coalesce(year(observation_date) BETWEEN first_year AND last_year, false) AS covers
FROM stg_observations JOIN int_station_elements USING (station_id, element)

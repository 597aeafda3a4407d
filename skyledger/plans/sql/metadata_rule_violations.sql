WITH good_ranges AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_no FROM stg_inventory WHERE first_year <= last_year
)
SELECT rule_name, station_id, count(*) AS row_count
FROM (SELECT 'bad_coordinates' AS rule_name, station_id FROM stg_stations
      WHERE (abs(latitude) <= 90 AND abs(longitude) <= 180) IS NOT TRUE
      UNION ALL
      SELECT 'unknown_country', station_id FROM stg_stations
      WHERE station_id[1:2] NOT IN (SELECT country_code FROM raw_countries)
      UNION ALL
      SELECT 'unlisted_station', station_id
      FROM configured_stations ANTI JOIN stg_stations USING (station_id)
      WHERE station_id IS NOT NULL
      UNION ALL
      SELECT 'bad_year_range', station_id FROM stg_inventory
      WHERE (first_year <= last_year) IS NOT TRUE
      UNION ALL
      SELECT 'overlapping_years', station_id FROM good_ranges a
      WHERE EXISTS (FROM good_ranges b
                    WHERE b.station_id = a.station_id AND b.element = a.element
                      AND b.row_no <> a.row_no
                      AND b.first_year <= a.last_year AND a.first_year <= b.last_year)
      UNION ALL
      SELECT 'unknown_quality_flag', station_id
      FROM readings ANTI JOIN quality_flag_metadata USING (quality_flag)
      WHERE quality_flag IS NOT NULL
      UNION ALL
      SELECT 'no_unit', station_id FROM readings ANTI JOIN element_metadata USING (element)
      WHERE element IS NOT NULL)
GROUP BY ALL

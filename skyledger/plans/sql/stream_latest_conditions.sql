SELECT station_id, element, observation_date, received_at,
       raw_value * scale_factor AS normalized_value, unit
FROM received_readings JOIN element_metadata USING (element)
WHERE quality_flag IS NULL AND station_id <> '' AND raw_value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_id, element
                           ORDER BY observation_date DESC, received_at DESC, raw_value DESC) = 1

SELECT element, readings.* EXCLUDE (element), scale_factor, unit, description AS element_description,
       raw_value * scale_factor AS normalized_value
FROM readings LEFT JOIN element_metadata USING (element)

SELECT check_name, city, station_id, observation_date, element, raw_value, normalized_value,
       quality_flag, quality_issue, is_quality_valid
FROM out_of_range

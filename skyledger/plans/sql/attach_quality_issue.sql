SELECT quality_flag, readings.* EXCLUDE (quality_flag), description AS quality_issue,
       quality_flag IS NULL AS is_quality_valid
FROM readings LEFT JOIN quality_flag_metadata USING (quality_flag)

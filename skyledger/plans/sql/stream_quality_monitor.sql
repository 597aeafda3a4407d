SELECT received_at::DATE AS arrival_date, source_flag, count(*) AS reading_count,
       count(quality_flag) AS flagged_count,
       count(*) FILTER (element IS NULL OR raw_value IS NULL) AS unusable_count,
       count(*) FILTER (
           element IN ('TMAX', 'TMIN', 'TAVG') AND raw_value * scale_factor NOT BETWEEN -80 AND 60
           OR element IN ('PRCP', 'SNOW', 'SNWD') AND raw_value * scale_factor < 0)
           AS out_of_range_count,
       count(*) FILTER (received_at::DATE - observation_date > 7) AS late_count,
       max(received_at::DATE - observation_date)::INTEGER AS max_delay_days
FROM received_readings LEFT JOIN element_metadata USING (element)
GROUP BY ALL

SELECT source_flag, element, raw_value,
       (sum(count(*)) OVER (PARTITION BY source_flag, element))::BIGINT AS group_count,
       count(*) AS approx_count
FROM readings
WHERE element IS NOT NULL AND raw_value IS NOT NULL
GROUP BY source_flag, element, raw_value
QUALIFY group_count >= 200 AND approx_count * 50 >= group_count

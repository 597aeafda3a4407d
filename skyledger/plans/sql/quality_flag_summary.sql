SELECT *, reading_count / sum(reading_count) OVER (PARTITION BY year, element, source_flag) AS share
FROM (SELECT year(observation_date)::INTEGER AS year, element, source_flag, quality_flag,
             description AS quality_issue,
             count(*) AS reading_count, count(DISTINCT station_id) AS station_count
      FROM readings LEFT JOIN quality_flag_metadata USING (quality_flag)
      GROUP BY ALL)

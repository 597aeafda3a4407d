-- The days whose narratives are rewritten.
SELECT station_id, observation_date, written AS previous_generated_at,
       count(*)::INTEGER AS changed_measures
FROM (SELECT station_id, observation_date, written, element
      FROM enriched_history
      JOIN (SELECT station_id, observation_date, max(generated_at) AS written
            FROM weather_narratives GROUP BY ALL) USING (station_id, observation_date)
      WHERE is_quality_valid AND year(observation_date) IN (2024, 2025)
      GROUP BY ALL
      HAVING max(normalized_value)
             IS DISTINCT FROM max(normalized_value) FILTER (received_at <= written))
GROUP BY ALL

SELECT *, year(observation_date)::INTEGER AS year FROM history_mart

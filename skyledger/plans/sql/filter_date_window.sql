SELECT * FROM raw_observations WHERE year(obs_date) IN (2024, 2025)

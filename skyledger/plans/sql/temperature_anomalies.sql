WITH highs AS (
    SELECT station_id, observation_date, tmax_c,
           dayofyear(make_date(2024, month(observation_date), day(observation_date))) AS number
    FROM history_days WHERE tmax_c BETWEEN -80 AND 60
)
SELECT *, tmax_c - normal_tmax_c AS anomaly_c
FROM (SELECT station_id, d.observation_date, d.tmax_c, count(*)::INTEGER AS baseline_days,
             CASE WHEN count(*) >= 20 THEN avg(baseline.tmax_c) END AS normal_tmax_c
      FROM (SELECT * REPLACE ((number + unnest(range(-7, 8)) + 365) % 366 + 1 AS number)
            FROM highs WHERE year(observation_date) IN (2024, 2025)) d
      JOIN highs baseline USING (station_id, number)
      GROUP BY ALL)

-- The points to which each station's seasonal curve is fitted.
SELECT station_id, (observation_date - DATE '2024-01-01') / 365.25 AS t, tmax_c
FROM history_days WHERE tmax_c BETWEEN -80 AND 60
QUALIFY count(*) OVER (PARTITION BY station_id) >= 700

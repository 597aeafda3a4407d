-- The days for which a mean is estimated.
SELECT station_id, observation_date,
       CASE WHEN tavg_c BETWEEN tmin_c AND tmax_c THEN tavg_c END AS actual_c,
       (tmax_c + tmin_c) / 2 AS midpoint_c
FROM station_days
WHERE year(observation_date) = 2025 AND tmin_c BETWEEN -80 AND tmax_c AND tmax_c <= 60

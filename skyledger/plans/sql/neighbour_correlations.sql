SELECT station_id, neighbour_id, count(*)::INTEGER AS shared_days,
       CASE WHEN min(tmax_c) < max(tmax_c) AND min(neighbour_c) < max(neighbour_c)
            THEN corr(tmax_c, neighbour_c) END AS correlation,
       avg(tmax_c - neighbour_c) AS mean_difference_c,
       avg(abs(tmax_c - neighbour_c)) AS mean_abs_difference_c
FROM station_days JOIN neighbour_highs USING (station_id, observation_date)
WHERE tmax_c BETWEEN -80 AND 60 AND neighbour_c BETWEEN -80 AND 60
GROUP BY ALL
HAVING count(*) >= 30

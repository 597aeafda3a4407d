SELECT *, sum(heating_degree_days) OVER so_far AS heating_ytd,
       sum(cooling_degree_days) OVER so_far AS cooling_ytd
FROM (SELECT station_id, date_trunc('month', observation_date)::DATE AS month,
             count(*)::INTEGER AS day_count,
             sum(greatest(0, 18 - (tmax_c + tmin_c) / 2)) AS heating_degree_days,
             sum(greatest(0, (tmax_c + tmin_c) / 2 - 18)) AS cooling_degree_days
      FROM station_days
      WHERE tmax_c BETWEEN -80 AND 60 AND tmin_c BETWEEN -80 AND 60
      GROUP BY ALL)
WINDOW so_far AS (PARTITION BY station_id, year(month) ORDER BY month)

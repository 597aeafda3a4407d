SELECT *, tmax_c - neighbour_median_c AS difference_c
FROM (SELECT station_id, observation_date, tmax_c, count(*)::INTEGER AS neighbour_count,
             median(neighbour_c) AS neighbour_median_c
      FROM station_days JOIN neighbour_highs USING (station_id, observation_date)
      GROUP BY ALL)
WHERE neighbour_count >= 3 AND abs(difference_c) > 10.025

SELECT city, date_trunc('month', observation_date)::DATE AS month, count(*) AS station_days,
       count(*) FILTER (done) AS narrated,
       count(*) FILTER (NOT done AND city_done) AS hidden,
       count(*) FILTER (NOT done AND NOT city_done) AS waiting,
       count(*) FILTER (done) / count(*) AS coverage
FROM (SELECT *,
             EXISTS (FROM weather_narratives n WHERE n.station_id = d.station_id
                     AND n.observation_date = d.observation_date) AS done,
             EXISTS (FROM weather_narratives n WHERE n.city = d.city
                     AND n.observation_date = d.observation_date) AS city_done
      FROM station_days d)
GROUP BY ALL

SELECT month,
       ['province', 'country', 'all'][1 + grouping(province) + grouping(country_code)]
           AS region_level,
       country_code, province,
       CASE WHEN grouping(country_code) = 0 THEN min(name) END AS country_name,
       count(DISTINCT station_id) AS station_count, count(*) AS day_count,
       avg(tmax_c) AS mean_tmax_c, avg(tmin_c) AS mean_tmin_c,
       avg(precipitation_mm) AS mean_precipitation_mm
FROM (SELECT *, date_trunc('month', observation_date)::DATE AS month,
             station_id[1:2] AS country_code
      FROM station_days JOIN sites USING (station_id))
LEFT JOIN (SELECT country_code, min(country_name) AS name FROM raw_countries GROUP BY ALL)
USING (country_code)
GROUP BY month, ROLLUP (country_code, province)

WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM weather_narratives),
claims AS (
    SELECT row_no, station_id, observation_date,
           replace(unnest(regexp_extract_all(narrative, pattern, 1)), '−', '-')::DOUBLE AS number,
           unnest(regexp_extract_all(narrative, pattern, 2)) AS unit
    FROM (SELECT *, '([-−]?[0-9]+(?:\.[0-9]+)?) ?(°C|mm|m/s)' AS pattern FROM numbered)
),
tallies AS (
    SELECT row_no, count(*) AS stated,
           count(*) FILTER (len([m FOR m IN candidates IF abs(m - number) < 0.05 - 1e-9]) = 0) AS wrong
    FROM (SELECT *, CASE unit WHEN '°C' THEN [tmax_c, tmin_c, tavg_c]
                              WHEN 'mm' THEN [precipitation_mm, snowfall_mm, snow_depth_mm]
                              ELSE [avg_wind_speed_ms] END AS candidates
          FROM claims LEFT JOIN station_days USING (station_id, observation_date))
    GROUP BY ALL
)
SELECT station_id, observation_date, model_name, generated_at,
       coalesce(stated, 0)::INTEGER AS claim_count, coalesce(wrong, 0)::INTEGER AS unsupported_count,
       CASE WHEN station_name IS NULL THEN 'no_station_day'
            WHEN stated IS NULL THEN 'no_claims'
            WHEN wrong > 0 THEN 'unsupported' ELSE 'supported' END AS verdict
FROM numbered
LEFT JOIN tallies USING (row_no)
LEFT JOIN station_days USING (station_id, observation_date)

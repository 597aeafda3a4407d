WITH centred AS (
    SELECT *, median(round(value_c * 10)) OVER pool AS middle,
           round(value_c * 10) - median(round(value_c * 10)) OVER pool AS deviation
    FROM temperature_history
    WINDOW pool AS (PARTITION BY station_id, measure_name, month(observation_date))
),
spread AS (
    SELECT *, median(abs(deviation)) OVER pool AS mad, count(*) OVER pool AS pooled
    FROM centred
    WINDOW pool AS (PARTITION BY station_id, measure_name, month(observation_date))
)
SELECT station_id, observation_date, measure_name, value_c,
       middle / 10 AS median_c, mad / 10 AS mad_c, deviation / mad AS score
FROM spread
WHERE pooled >= 25 AND mad > 0 AND abs(deviation) > 6 * mad

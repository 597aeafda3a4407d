SELECT station_id, spell_type, min(observation_date) AS start_date, max(observation_date) AS end_date,
       count(*)::INTEGER AS day_count,
       CASE spell_type WHEN 'cold' THEN min(value) ELSE max(value) END AS peak_value
FROM (SELECT *, observation_date - (row_number() OVER (
                 PARTITION BY station_id, spell_type ORDER BY observation_date))::INTEGER AS spell
      FROM (SELECT *, 'hot' AS spell_type, tmax_c AS value FROM history_days WHERE tmax_c >= 30
            UNION ALL
            SELECT *, 'cold', tmin_c FROM history_days WHERE tmin_c <= -15
            UNION ALL
            SELECT *, 'dry', precipitation_mm FROM history_days
            WHERE precipitation_mm >= 0 AND precipitation_mm < 1))
GROUP BY station_id, spell_type, spell
HAVING count(*) >= CASE spell_type WHEN 'dry' THEN 10 ELSE 3 END

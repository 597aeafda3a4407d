SELECT file_name,
       count(*) FILTER (outcome = 'loaded') AS loaded_count,
       count(*) FILTER (outcome NOT IN ('loaded', 'outside_window')) AS rejected_count,
       count(*) FILTER (outcome = 'outside_window') AS skipped_count,
       min(obs_date) FILTER (outcome = 'loaded') AS first_date,
       max(obs_date) FILTER (outcome = 'loaded') AS last_date
FROM parsed_lines
GROUP BY ALL

-- All values from which the quantiles are taken.
SELECT element, date_trunc('month', observation_date)::DATE AS month,
       list_sort(list(raw_value * scale_factor)) AS sorted
FROM readings JOIN element_metadata USING (element)
WHERE quality_flag IS NULL AND raw_value IS NOT NULL GROUP BY ALL

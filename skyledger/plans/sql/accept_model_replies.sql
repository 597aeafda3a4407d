SELECT city, station_id, observation_date, narrative, model_name, replied_at AS generated_at
FROM accepted_items ANTI JOIN weather_narratives USING (station_id, observation_date)
QUALIFY row_number() OVER (
    PARTITION BY station_id, observation_date ORDER BY replied_at, call_id, item_no) = 1

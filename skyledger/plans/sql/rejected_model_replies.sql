SELECT call_id, item_no, model_name, reason, station_id, date_text
FROM judged_items
WHERE reason IS NOT NULL

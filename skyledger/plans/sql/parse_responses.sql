SELECT * FROM judged_items

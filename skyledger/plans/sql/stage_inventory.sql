SELECT * FROM stg_inventory

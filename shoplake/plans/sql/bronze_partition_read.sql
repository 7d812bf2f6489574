SELECT * FROM raw_inventory WHERE warehouse_id = 'WH_EAST'

SELECT id AS session_id, config_id AS store_id FROM sessions WHERE config_id IN (1, 2, 10, 48)

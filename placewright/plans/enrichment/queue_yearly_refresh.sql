SELECT location_hash, location, to_json([location_hash, location])::VARCHAR AS payload
FROM ref_location
WHERE {{is_new}} OR last_update_dttm < {{run_time}} - INTERVAL 360 DAY

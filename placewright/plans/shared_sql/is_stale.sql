(last_update_dttm < {{run_time}} - INTERVAL 30 DAY) IS TRUE

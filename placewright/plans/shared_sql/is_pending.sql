{{is_new}} OR {{is_stale}}

SELECT * FROM {{judged_results}} WHERE location_hash IS NOT NULL

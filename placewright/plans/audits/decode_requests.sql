SELECT message_id, verdict, location_hash, location FROM {{judged_requests}}

WITH compared AS (
    SELECT
        location_hash, failed, kept.place_id AS old_place_id, fresh.place_id AS new_place_id,
        kept.latitude AS lat_a, kept.longitude AS lng_a, lat AS lat_b, lng AS lng_b
    FROM ref_location AS kept JOIN {{present_answers}} AS fresh ON id = location_hash
    WHERE {{is_stale}}
)
SELECT
    location_hash, old_place_id, new_place_id, {{metres}} AS moved_m,
    CASE WHEN failed THEN 'failed'
         WHEN coalesce(old_place_id, new_place_id) IS NULL THEN 'unresolved'
         WHEN new_place_id IS NULL THEN 'lost'
         WHEN old_place_id IS NULL THEN 'found'
         WHEN old_place_id <> new_place_id THEN 'replaced'
         WHEN moved_m > 100 THEN 'moved'
         ELSE 'same' END AS change_kind
FROM compared

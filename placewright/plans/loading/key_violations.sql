SELECT
    feed.location_hash,
    count(*) AS feed_rows,
    count(DISTINCT change_id) AS changes,
    count(DISTINCT feed.location) AS addresses,
    bool_or(kept.location_hash IS NOT NULL) AS in_table,
    bool_or(kept.location_hash IS NOT NULL AND feed.location IS NOT NULL
        AND feed.location IS DISTINCT FROM kept.location) AS other_address
FROM location_changes AS feed LEFT JOIN ref_location AS kept ON kept.location_hash = feed.location_hash
GROUP BY feed.location_hash
HAVING feed.location_hash IS NULL OR feed_rows > 1 OR in_table

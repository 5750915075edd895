SELECT
    record_id, entity_id, scraped_at AS moved_at,
    lag(place_id) OVER history AS from_place_id,
    place_id AS to_place_id,
    short_country <> lag(short_country) OVER history AS changed_country
FROM {{located_records}}
WHERE entity_id IS NOT NULL AND place_id IS NOT NULL
WINDOW history AS (PARTITION BY entity_id ORDER BY scraped_at, record_id)
QUALIFY from_place_id <> to_place_id

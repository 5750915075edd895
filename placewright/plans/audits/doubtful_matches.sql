WITH split AS (
    SELECT
        *,
        list_distinct(regexp_extract_all(lower(location), '[\p{L}\p{N}]+')) AS raw,
        list_distinct(regexp_extract_all(lower(formatted_address), '[\p{L}\p{N}]+')) AS cleansed
    FROM ref_location
)
SELECT
    location_hash, location, formatted_address,
    len(list_intersect(raw, cleansed))::INTEGER AS shared_words,
    shared_words / least(len(raw), len(cleansed)) AS overlap
FROM split
WHERE len(raw) > 0 AND len(cleansed) > 0 AND 4 * shared_words < least(len(raw), len(cleansed))

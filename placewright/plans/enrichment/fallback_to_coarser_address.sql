WITH RECURSIVE tries AS (
    SELECT location_hash, 0 AS parts_dropped, location AS remainder
    FROM ref_location
    WHERE result_count = 0 AND location IS NOT NULL
    UNION ALL
    SELECT location_hash, parts_dropped + 1, ltrim(substr(remainder, strpos(remainder, ',') + 1), ' ')
    FROM tries
    WHERE contains(remainder, ',')
),
hits AS (
    SELECT location_hash, parts_dropped, remainder AS matched_address, place_id, formatted_address
    FROM tries JOIN {{recorded_answers}} ON id = remainder
    WHERE parts_dropped > 0 AND result_count > 0
    QUALIFY row_number() OVER (PARTITION BY location_hash ORDER BY parts_dropped) = 1
)
SELECT * FROM (SELECT location_hash FROM tries WHERE parts_dropped = 0) LEFT JOIN hits USING (location_hash)

SELECT
    location_hash, short_country, (result_count > 1) IS TRUE AS ambiguous, location, formatted_address,
    count(*) OVER stratum / least(count(*) OVER stratum, 20) AS weight
FROM ref_location
WHERE place_id IS NOT NULL
WINDOW stratum AS (PARTITION BY short_country, ambiguous)
QUALIFY row_number() OVER (PARTITION BY short_country, ambiguous ORDER BY md5('review:' || location_hash)) <= 20

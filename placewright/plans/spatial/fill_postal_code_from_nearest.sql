WITH located AS (
    SELECT short_country, location_hash, latitude, longitude, nullif(long_postal_code, '') AS postal_code
    FROM ref_location
    WHERE short_country IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
),
nearest AS (
    SELECT location_hash, donor_hash, postal_code, {{metres}} AS distance_m
    FROM located AS target(short_country, location_hash, lat_a, lng_a, own_code)
    JOIN located AS donor(short_country, donor_hash, lat_b, lng_b, postal_code) USING (short_country)
    WHERE own_code IS NULL AND postal_code IS NOT NULL AND distance_m <= 2000
    QUALIFY row_number() OVER (PARTITION BY location_hash ORDER BY distance_m, donor_hash) = 1
)
SELECT * FROM (SELECT location_hash FROM located WHERE postal_code IS NULL) LEFT JOIN nearest USING (location_hash)

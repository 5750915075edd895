WITH centred AS (
    SELECT
        location_hash, latitude AS lat_b, longitude AS lng_b,
        quantile_disc(latitude, 0.5) OVER locality AS lat_a,
        quantile_disc(longitude, 0.5) OVER locality AS lng_a
    FROM ref_location
    WHERE short_country IS NOT NULL AND long_locality IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
    WINDOW locality AS (PARTITION BY short_country, short_admin_area_level_1, long_locality)
    QUALIFY count(*) OVER locality >= 5
)
SELECT location_hash, lat_a AS median_lat, lng_a AS median_lng, {{metres}} AS distance_m
FROM centred
WHERE distance_m > 50000

SELECT
    (3 - grouping(short_country) - grouping(short_admin_area_level_1) - grouping(long_locality))::INTEGER AS depth,
    short_country, short_admin_area_level_1, long_locality,
    count(*) AS locations, count(DISTINCT place_id) AS places, count(*) FILTER (result_count > 1) AS ambiguous
FROM ref_location
WHERE place_id IS NOT NULL
GROUP BY ROLLUP (short_country, short_admin_area_level_1, long_locality)
HAVING count(*) > 0

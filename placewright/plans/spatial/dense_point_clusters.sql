WITH RECURSIVE neighbours AS (SELECT hash_a, hash_b FROM {{point_distances}} WHERE distance_m <= 100),
cores AS (SELECT hash_a AS core FROM neighbours GROUP BY hash_a HAVING count(*) >= 4),
core_links AS (SELECT * FROM neighbours WHERE hash_a IN (FROM cores) AND hash_b IN (FROM cores)),
reached AS (
    SELECT core AS origin, core FROM cores WHERE core NOT IN (SELECT hash_a FROM core_links WHERE hash_b < hash_a)
    UNION
    SELECT origin, hash_b FROM reached JOIN core_links ON hash_a = core WHERE hash_b > origin
),
clusters AS (SELECT core AS point_hash, min(origin) AS own FROM reached GROUP BY core),
touching AS (
    SELECT hash_a AS point_hash, min(own) AS near FROM neighbours JOIN clusters ON hash_b = point_hash GROUP BY hash_a
)
SELECT
    point_hash,
    CASE WHEN own IS NOT NULL THEN 'core' WHEN near IS NOT NULL THEN 'border' ELSE 'noise' END AS point_role,
    coalesce(own, near) AS cluster_hash
FROM {{points}} LEFT JOIN clusters USING (point_hash) LEFT JOIN touching USING (point_hash)

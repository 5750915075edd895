WITH memberships AS (
    SELECT location_hash AS member, unnest(['place ' || place_id, 'text ' || nullif({{normalized_location}}, '')]) AS link
    FROM ref_location
)
SELECT member AS location_hash, smallest AS cluster_hash, count(*) OVER (PARTITION BY smallest) AS cluster_size
FROM {{smallest_connected}}

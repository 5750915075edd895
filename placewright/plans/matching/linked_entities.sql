WITH memberships AS (
    SELECT DISTINCT entity_id AS member, if(long_street_number IS NULL, NULL, place_id) AS link
    FROM {{located_records}}
    WHERE entity_id IS NOT NULL
)
SELECT member AS entity_id, smallest AS network_id, count(*) OVER (PARTITION BY smallest) AS network_size
FROM {{smallest_connected}}

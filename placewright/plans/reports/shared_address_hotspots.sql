WITH crowds AS (
    SELECT
        short_country, place_id,
        count(DISTINCT entity_id) AS entities, count(*) AS records, count(DISTINCT address) AS spellings
    FROM {{located_records}}
    WHERE entity_id IS NOT NULL AND place_id IS NOT NULL AND short_country IS NOT NULL
    GROUP BY short_country, place_id
)
SELECT
    short_country,
    (row_number() OVER (PARTITION BY short_country ORDER BY entities DESC, place_id))::INTEGER AS place_rank,
    place_id, entities, records, spellings
FROM crowds
QUALIFY place_rank <= 10

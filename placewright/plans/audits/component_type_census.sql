WITH found AS (
    SELECT id, unnest(json_extract(enrichment_api_response, '$[0].address_components[*]')) ->> '$.types[0]' AS first_type
    FROM {{recorded_answers}}
)
SELECT
    first_type,
    count(*) AS components,
    count(DISTINCT id) AS answers,
    regexp_full_match(first_type,
        'street_number|route|postal_code|postal_code_suffix|country|locality|administrative_area_level_[1-5]'
    ) IS TRUE AS mapped,
    if(mapped, components - answers, components) AS lost
FROM found
GROUP BY first_type

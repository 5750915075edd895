-- The flat columns for each row of the relation asked(id, response).
WITH listed AS (
    SELECT id, CASE WHEN json_valid(response) THEN CASE WHEN json_type(response) = 'ARRAY' THEN response END END AS answer
    FROM asked
),
type_words AS (
    SELECT id, list_sort(list(DISTINCT word)) AS words
    FROM (SELECT id, unnest((answer -> '$[0]') ->> '$..types[*]') AS word FROM listed)
    WHERE NOT regexp_full_match(word, '(administrative_area|sublocality|sublocality_area)_level_[1-5]')
      AND word NOT IN ('continent', 'country', 'colloquial_area', 'locality', 'sublocality',
          'neighborhood', 'political', 'postal_code', 'postal_town', 'ward', 'route', 'premise')
    GROUP BY id
),
parts AS (
    SELECT
        *,
        json_extract(answer, '$[0].address_components[*]') AS components,
        list_filter(components, lambda c: (c ->> '$.types[0]') = 'street_number')[-1] AS street_number,
        list_filter(components, lambda c: (c ->> '$.types[0]') = 'route')[-1] AS route,
        list_filter(components, lambda c: (c ->> '$.types[0]') = 'political')[-1] AS political,
        list_filter(components, lambda c: (c ->> '$.types[0]') = 'locality')[-1] AS locality,
        list_filter(components, lambda c: (c ->> '$.types[0]') = 'postal_code')[-1] AS postal_code,
        list_filter(components, lambda c: (c ->> '$.types[0]') = 'postal_code_suffix')[-1] AS postal_code_suffix,
        list_filter(components, lambda c: (c ->> '$.types[0]') = 'postal_town')[-1] AS postal_town,
        list_filter(components, lambda c: (c ->> '$.types[0]') = 'premise')[-1] AS premise,
        list_filter(components, lambda c: (c ->> '$.types[0]') = 'country')[-1] AS country,
        list_filter(components, lambda c: (c ->> '$.types[0]') = 'administrative_area_level_1')[-1]
            AS admin_area_level_1,
        list_filter(components, lambda c: (c ->> '$.types[0]') = 'administrative_area_level_2')[-1]
            AS admin_area_level_2,
        list_filter(components, lambda c: (c ->> '$.types[0]') = 'administrative_area_level_3')[-1]
            AS admin_area_level_3,
        list_filter(components, lambda c: (c ->> '$.types[0]') = 'administrative_area_level_4')[-1]
            AS admin_area_level_4,
        list_filter(components, lambda c: (c ->> '$.types[0]') = 'administrative_area_level_5')[-1]
            AS admin_area_level_5,
        list_filter(components, lambda c: (c ->> '$.types[0]') = 'establishment')[-1] AS establishment
    FROM listed
)
SELECT
    id,
    answer IS NULL AS failed,
    coalesce(answer, '[]') AS enrichment_api_response,
    coalesce(json_array_length(answer), 0)::INTEGER AS result_count,
    CASE WHEN result_count > 0 THEN result_count > 1 END AS partial_match,
    answer ->> '$[0].formatted_address' AS formatted_address,
    answer ->> '$[0].place_id' AS place_id,
    answer ->> '$[0].geometry.location_type' AS location_precision,
    TRY_CAST(answer ->> '$[0].geometry.location.lat' AS DOUBLE) AS lat,
    TRY_CAST(answer ->> '$[0].geometry.location.lng' AS DOUBLE) AS lng,
    TRY_CAST(answer ->> '$[0].geometry.location.lat' AS DECIMAL(11, 6)) AS latitude,
    TRY_CAST(answer ->> '$[0].geometry.location.lng' AS DECIMAL(11, 6)) AS longitude,
    coalesce(words, []) AS words,
    street_number ->> '$.long_name' AS long_street_number,
    street_number ->> '$.short_name' AS short_street_number,
    route ->> '$.long_name' AS long_route,
    route ->> '$.short_name' AS short_route,
    political ->> '$.long_name' AS long_political,
    political ->> '$.short_name' AS short_political,
    locality ->> '$.long_name' AS long_locality,
    locality ->> '$.short_name' AS short_locality,
    postal_code ->> '$.long_name' AS long_postal_code,
    postal_code ->> '$.short_name' AS short_postal_code,
    postal_code_suffix ->> '$.long_name' AS long_postal_code_suffix,
    postal_code_suffix ->> '$.short_name' AS short_postal_code_suffix,
    postal_town ->> '$.long_name' AS long_postal_town,
    postal_town ->> '$.short_name' AS short_postal_town,
    premise ->> '$.long_name' AS long_premise,
    premise ->> '$.short_name' AS short_premise,
    country ->> '$.long_name' AS long_country,
    country ->> '$.short_name' AS short_country,
    admin_area_level_1 ->> '$.long_name' AS long_admin_area_level_1,
    admin_area_level_1 ->> '$.short_name' AS short_admin_area_level_1,
    admin_area_level_2 ->> '$.long_name' AS long_admin_area_level_2,
    admin_area_level_2 ->> '$.short_name' AS short_admin_area_level_2,
    admin_area_level_3 ->> '$.long_name' AS long_admin_area_level_3,
    admin_area_level_3 ->> '$.short_name' AS short_admin_area_level_3,
    admin_area_level_4 ->> '$.long_name' AS long_admin_area_level_4,
    admin_area_level_4 ->> '$.short_name' AS short_admin_area_level_4,
    admin_area_level_5 ->> '$.long_name' AS long_admin_area_level_5,
    admin_area_level_5 ->> '$.short_name' AS short_admin_area_level_5,
    establishment ->> '$.long_name' AS long_establishment,
    establishment ->> '$.short_name' AS short_establishment
FROM parts LEFT JOIN type_words USING (id)

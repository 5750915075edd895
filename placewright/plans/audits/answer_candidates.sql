WITH listed AS (
    SELECT
        id AS address, lat AS lat_a, lng AS lng_a,
        unnest(json_extract(enrichment_api_response, '$[*]')) AS candidate,
        unnest(generate_series(1, result_count))::INTEGER AS candidate_no
    FROM {{recorded_answers}}
    WHERE result_count > 1
),
placed AS (
    SELECT
        *,
        TRY_CAST(candidate ->> '$.geometry.location.lat' AS DOUBLE) AS lat_b,
        TRY_CAST(candidate ->> '$.geometry.location.lng' AS DOUBLE) AS lng_b
    FROM listed
)
SELECT
    address, candidate_no,
    candidate ->> '$.place_id' AS place_id,
    candidate ->> '$.formatted_address' AS formatted_address,
    candidate ->> '$.geometry.location_type' AS location_precision,
    (candidate -> '$.partial_match')::VARCHAR IS NOT DISTINCT FROM 'true' AS provider_partial,
    {{metres}} AS distance_m
FROM placed

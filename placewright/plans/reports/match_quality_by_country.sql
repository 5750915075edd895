WITH found AS (
    SELECT
        *,
        {{stored_precision}} AS word,
        CASE WHEN json_valid(enrichment_api_response) THEN enrichment_api_response END AS answer
    FROM ref_location
    WHERE result_count >= 1
)
SELECT
    short_country,
    count(*) AS locations,
    count(*) FILTER (word = 'ROOFTOP') AS rooftop,
    count(*) FILTER (word = 'RANGE_INTERPOLATED') AS range_interpolated,
    count(*) FILTER (word = 'GEOMETRIC_CENTER') AS geometric_center,
    count(*) FILTER (word = 'APPROXIMATE') AS approximate,
    locations - rooftop - range_interpolated - geometric_center - approximate AS other_precision,
    count(*) FILTER (result_count > 1) AS ambiguous,
    count(*) FILTER ((answer -> '$[0].partial_match')::VARCHAR = 'true') AS provider_partial,
    rooftop / locations AS rooftop_share
FROM found
GROUP BY short_country

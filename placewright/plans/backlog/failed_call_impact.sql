WITH called AS (
    SELECT
        location, place_id,
        CASE WHEN response IS NULL THEN coalesce(error_code, 'no_reply')
             WHEN NOT json_valid(response) THEN 'not_json'
             WHEN json_type(response) <> 'ARRAY' THEN 'not_list' END AS failure
    FROM ref_location LEFT JOIN geocoder_answers ON address = location
    WHERE {{is_pending}}
)
SELECT failure, count(*) AS locations, count(DISTINCT location) AS addresses, count(place_id) AS geocodes_lost
FROM called
WHERE failure IS NOT NULL
GROUP BY failure

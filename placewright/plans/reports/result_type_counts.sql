WITH typed AS (
    SELECT short_country, {{stored_types}} AS words, count(*) OVER (PARTITION BY short_country) AS typed_rows
    FROM ref_location
    WHERE len(words) > 0
)
SELECT short_country, type_name, count(*) AS locations, locations / typed_rows AS share
FROM (SELECT *, unnest(words) AS type_name FROM typed)
GROUP BY short_country, type_name, typed_rows

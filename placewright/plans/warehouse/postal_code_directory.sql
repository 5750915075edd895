WITH counted AS (
    SELECT short_country, long_postal_code, nullif(long_locality, '') AS locality, count(*) AS uses
    FROM ref_location
    WHERE short_country <> '' AND long_postal_code <> ''
    GROUP BY ALL
)
SELECT
    short_country, long_postal_code,
    (sum(uses) OVER code)::BIGINT AS locations,
    count(locality) OVER code AS localities,
    locality AS main_locality,
    CASE WHEN locality IS NOT NULL THEN uses / locations END AS main_share
FROM counted
WINDOW code AS (PARTITION BY short_country, long_postal_code)
QUALIFY row_number() OVER (code ORDER BY locality IS NULL, uses DESC, locality) = 1

WITH streets AS (
    SELECT DISTINCT
        short_country, long_route, short_route,
        regexp_extract_all(long_route, '[^ ]+') AS long_words,
        regexp_extract_all(short_route, '[^ ]+') AS short_words
    FROM ref_location
    WHERE short_country IS NOT NULL AND len(long_words) = len(short_words)
),
pairs AS (
    SELECT DISTINCT
        short_country, long_route, short_route, unnest(long_words) AS long_word, unnest(short_words) AS short_word
    FROM streets
)
SELECT
    short_country, long_word, short_word, count(*) AS streets,
    count(*) OVER (PARTITION BY short_country, long_word) AS variants
FROM pairs
WHERE long_word <> short_word
GROUP BY short_country, long_word, short_word
QUALIFY row_number() OVER (PARTITION BY short_country, long_word ORDER BY count(*) DESC, short_word) = 1

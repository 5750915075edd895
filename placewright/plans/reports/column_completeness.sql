SELECT
    country AS short_country,
    column_name,
    count(*) AS locations,
    count(nullif(cell, '')) AS filled,
    count(DISTINCT nullif(cell, '')) AS distinct_values,
    filled / locations AS filled_share
FROM (SELECT short_country AS country, COLUMNS('^(long|short)_') FROM ref_location WHERE place_id IS NOT NULL)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS('^(long|short)_')))
GROUP BY country, column_name

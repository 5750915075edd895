WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY address ORDER BY scraped_at, record_id) AS use_no FROM {{located_records}}
)
SELECT
    source_name,
    date_trunc('month', scraped_at)::DATE AS scrape_month,
    count(*) AS records,
    count(location_hash) AS cached,
    count(place_id) AS resolved,
    resolved / records AS resolved_share,
    count(address) FILTER (use_no = 1) AS new_addresses
FROM numbered
GROUP BY source_name, scrape_month

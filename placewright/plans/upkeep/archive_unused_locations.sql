WITH uses AS (
    SELECT location_hash, scraped_at FROM ref_location JOIN scraped_addresses ON address = location
    UNION ALL
    SELECT upper(md5(address)), scraped_at FROM scraped_addresses
)
SELECT
    location_hash, last_used_at,
    (last_used_at < {{run_time}} - INTERVAL 180 DAY) IS NOT FALSE
        AND (load_dttm < {{run_time}} - INTERVAL 180 DAY) IS NOT FALSE
        AND enrichment_status IS DISTINCT FROM 'IN_PROCESS' AS archived
FROM ref_location
LEFT JOIN (SELECT location_hash, max(scraped_at) AS last_used_at FROM uses GROUP BY ALL) USING (location_hash)

WITH wanted AS (
    SELECT location_hash, count(DISTINCT record_id) AS demand
    FROM ref_location LEFT JOIN scraped_addresses ON location_hash = upper(md5(address))
    WHERE {{is_pending}}
    GROUP BY location_hash
)
SELECT *, row_number() OVER ranking AS priority, (sum(demand) OVER ranking)::BIGINT AS covered_records
FROM wanted
WINDOW ranking AS (ORDER BY demand DESC, location_hash)

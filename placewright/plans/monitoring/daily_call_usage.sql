WITH loads AS (
    SELECT
        *,
        count(*) OVER (ORDER BY sent_at RANGE BETWEEN INTERVAL 4999999 MICROSECOND PRECEDING AND CURRENT ROW) AS recent
    FROM {{requests}}
)
SELECT
    sent_at::DATE AS call_date,
    count(*) AS requests,
    count(DISTINCT location_hash) AS distinct_keys,
    requests - distinct_keys AS repeats,
    max(recent) AS peak_load,
    count(*) FILTER (recent > 120) AS over_limit
FROM loads
GROUP BY call_date

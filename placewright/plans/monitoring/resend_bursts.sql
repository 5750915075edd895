WITH marked AS (
    SELECT
        *,
        (sent_at > lag(sent_at) OVER (PARTITION BY location_hash ORDER BY sent_at) + INTERVAL 60 SECOND) IS TRUE AS gap
    FROM {{requests}}
),
numbered AS (SELECT *, sum(gap::INTEGER) OVER (PARTITION BY location_hash ORDER BY sent_at) AS burst FROM marked)
SELECT
    location_hash, min(sent_at) AS burst_start, max(sent_at) AS burst_end,
    count(*) AS requests, count(*) - 1 AS wasted_calls
FROM numbered
GROUP BY location_hash, burst
HAVING count(*) > 1

WITH messages AS (
    SELECT sent_at, if(verdict = 'ok', 'queued', 'rejected') AS counter FROM {{judged_requests}}
    UNION ALL
    SELECT sent_at, if(location_hash IS NULL, 'rejected', 'returned') FROM {{judged_results}}
),
hourly AS (
    SELECT
        date_trunc('hour', sent_at) AS hour_start,
        count(*) FILTER (counter = 'queued') AS queued,
        count(*) FILTER (counter = 'returned') AS returned,
        count(*) FILTER (counter = 'rejected') AS rejected
    FROM messages
    GROUP BY hour_start
)
SELECT *, (sum(queued - returned) OVER (ORDER BY hour_start))::BIGINT AS backlog FROM hourly

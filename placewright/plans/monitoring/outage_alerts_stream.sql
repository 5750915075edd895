SELECT
    time_bucket(INTERVAL 15 MINUTE, sent_at) - to_minutes(15 * quarters_back) AS window_start,
    count(*) AS results,
    count(*) FILTER (TRY_CAST((doc -> '$.result_count')::VARCHAR AS DOUBLE) = 0) AS empty_results,
    empty_results / results AS empty_share,
    results >= 5 AND 5 * empty_results >= 4 * results AS alert
FROM {{results}}, range(4) AS steps(quarters_back)
GROUP BY window_start

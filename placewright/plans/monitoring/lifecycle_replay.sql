WITH happenings AS (
    SELECT location_hash, sent_at, 1 AS turn, 'IN_PROCESS' AS effect FROM {{requests}}
    UNION ALL
    SELECT location_hash, sent_at, 2, 'COMPLETE' FROM {{results}}
    UNION ALL
    SELECT location_hash, reset_at, 3, 'RESET' FROM ref_location, status_resets
)
SELECT
    location_hash,
    list_reduce(
        list_prepend(enrichment_status, list(effect ORDER BY sent_at, turn)),
        lambda status, step: if(step = 'RESET', nullif(status, 'IN_PROCESS'), coalesce(step, status))
    ) AS enrichment_status,
    coalesce(max(sent_at) FILTER (turn = 2), last_update_dttm) AS last_update_dttm,
    count(*) FILTER (turn = 1) AS requests,
    count(*) FILTER (turn = 2) AS results
FROM ref_location LEFT JOIN happenings USING (location_hash)
GROUP BY location_hash, ref_location.enrichment_status, ref_location.last_update_dttm

WITH queue AS (
    SELECT location_hash, row_number() OVER (ORDER BY load_dttm NULLS LAST, location_hash) AS queue_position
    FROM ref_location
    WHERE {{is_pending}}
)
SELECT
    *,
    if(queue_position <= 360, 0, 1 + (queue_position - 361) // 120) AS "cycle",
    {{run_time}} + to_seconds(5 * "cycle") AS release_at
FROM queue

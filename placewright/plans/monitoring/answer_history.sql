WITH answers AS (
    SELECT *, doc ->> '$.place_id' AS place_id, doc ->> '$.formatted_address' AS formatted_address FROM {{results}}
),
marked AS (
    SELECT *, [place_id, formatted_address] IS DISTINCT FROM lag([place_id, formatted_address]) OVER in_time AS changed
    FROM answers
    WINDOW in_time AS (PARTITION BY location_hash ORDER BY sent_at, message_id)
),
numbered AS (
    SELECT *, (count_if(changed) OVER (PARTITION BY location_hash ORDER BY sent_at, message_id))::INTEGER AS version_no
    FROM marked
)
SELECT
    location_hash, version_no, place_id, formatted_address,
    min(sent_at) AS valid_from,
    lead(min(sent_at)) OVER (PARTITION BY location_hash ORDER BY version_no) AS valid_to,
    count(*) AS messages
FROM numbered
GROUP BY location_hash, version_no, place_id, formatted_address

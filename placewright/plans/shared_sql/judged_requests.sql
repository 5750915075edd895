SELECT
    message_id, partition_id, sent_at,
    CASE WHEN doc IS NULL THEN 'not_json'
         WHEN json_type(doc) <> 'ARRAY' THEN 'not_array'
         WHEN json_array_length(doc) < 2 THEN 'too_short'
         WHEN json_type(doc, '$[0]') <> 'VARCHAR' THEN 'bad_key'
         WHEN json_type(doc, '$[1]') NOT IN ('VARCHAR', 'NULL') THEN 'bad_address'
         ELSE 'ok' END AS verdict,
    CASE WHEN verdict = 'ok' THEN doc ->> '$[0]' END AS location_hash,
    CASE WHEN verdict = 'ok' THEN doc ->> '$[1]' END AS location
FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS doc FROM request_messages)

SELECT
    message_id, partition_id,
    CASE WHEN next_message_id IS NULL THEN 'missed' WHEN verdict = 'ok' THEN 'geocoded' ELSE 'rejected' END AS outcome,
    location_hash,
    CASE WHEN outcome = 'geocoded' THEN coalesce(answers.result_count, 0) END AS result_count,
    CASE WHEN outcome = 'geocoded' THEN answers.place_id END AS place_id
FROM {{judged_requests}}
LEFT JOIN worker_offsets USING (partition_id)
LEFT JOIN {{recorded_answers}} AS answers ON id = location
WHERE next_message_id IS NULL OR message_id >= next_message_id

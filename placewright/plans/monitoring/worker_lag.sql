SELECT
    partition_id,
    committed_at,
    count(message_id) AS messages,
    count(*) FILTER (message_id >= coalesce(next_message_id, message_id)) AS unread,
    min(sent_at) FILTER (message_id >= coalesce(next_message_id, message_id)) AS oldest_unread_at,
    floor((epoch_us({{run_time}}) - epoch_us(oldest_unread_at)) / 1000000)::BIGINT AS lag_s
FROM request_messages FULL JOIN worker_offsets USING (partition_id)
GROUP BY partition_id, committed_at

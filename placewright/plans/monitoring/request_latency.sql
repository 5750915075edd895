SELECT
    request.message_id, request.location_hash, request.sent_at AS requested_at,
    answer.message_id AS result_message_id,
    epoch_us(answer.sent_at) - epoch_us(request.sent_at) AS latency_us
FROM {{requests}} AS request
LEFT JOIN {{results}} AS answer ON answer.location_hash = request.location_hash AND answer.sent_at >= request.sent_at
QUALIFY row_number() OVER (PARTITION BY request.message_id ORDER BY answer.sent_at, answer.message_id) = 1

SELECT message_id, location_hash, sent_at AS requested_at, sent_at + INTERVAL 10 MINUTE AS deadline
FROM {{requests}} AS request
WHERE NOT EXISTS (
    SELECT 1 FROM {{results}} AS answer
    WHERE answer.location_hash = request.location_hash
      AND answer.sent_at BETWEEN request.sent_at AND request.sent_at + INTERVAL 10 MINUTE
)

SELECT *, CASE WHEN json_type(doc, '$.location_hash') = 'VARCHAR' THEN doc ->> '$.location_hash' END AS location_hash
FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS doc FROM result_messages)

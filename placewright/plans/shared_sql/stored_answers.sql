-- Per location key as id, the flat columns of the stored answer.
WITH asked AS (SELECT location_hash AS id, enrichment_api_response AS response FROM ref_location)
SELECT * FROM {{flattened}}

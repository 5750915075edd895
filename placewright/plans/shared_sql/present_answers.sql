-- Per location key as id, the flat columns of what the geocoder answers now.
WITH asked AS (SELECT location_hash AS id, response FROM ref_location LEFT JOIN geocoder_answers ON address = location)
SELECT * FROM {{flattened}}

-- Per address as id, the flat columns of its recorded answer.
WITH asked AS (SELECT address AS id, response FROM geocoder_answers)
SELECT * FROM {{flattened}}

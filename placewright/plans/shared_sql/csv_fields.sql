-- The records other than headers, with their unquoted fields as the list f.
SELECT * FROM (
    SELECT
        line_id, file_name,
        [CASE WHEN raw LIKE '"%' THEN replace(substr(raw, 2, length(raw) - 2), '""', '"') ELSE nullif(raw, '') END
            FOR raw IN regexp_extract_all(csv_record || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS f
    FROM location_csv
)
WHERE f[1] IS DISTINCT FROM 'location_hash'

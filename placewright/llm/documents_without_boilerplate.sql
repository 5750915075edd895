WITH lines AS (
    SELECT doc_id, source, number, raw, trim(raw, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS line
    FROM documents, unnest(string_split(text, chr(10))) WITH ORDINALITY AS split(raw, number)
),
boilerplate AS (
    SELECT line, min(doc_id) AS first_id FROM lines WHERE line <> '' GROUP BY line HAVING count(DISTINCT source) >= 5
),
cleaned AS (
    SELECT
        doc_id,
        count(*) FILTER (doc_id > first_id) AS removed,
        coalesce(string_agg(raw, chr(10) ORDER BY number) FILTER ((doc_id > first_id) IS NOT TRUE), '') AS rest
    FROM lines LEFT JOIN boilerplate USING (line)
    GROUP BY doc_id
)
SELECT doc_id, coalesce(removed, 0) AS n_removed_lines, rest AS text
FROM documents LEFT JOIN cleaned USING (doc_id)

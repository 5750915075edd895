CASE WHEN json_valid(result_type) THEN
    list_sort(list_distinct(
        [lower(word ->> '$') FOR word IN json_extract(result_type, '$.types[*]') IF json_type(word) = 'VARCHAR']))
ELSE [] END

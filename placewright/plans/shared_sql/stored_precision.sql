CASE WHEN json_valid(location_type) THEN
    CASE WHEN json_type(location_type, '$.types') = 'VARCHAR' THEN location_type ->> '$.types' END
END

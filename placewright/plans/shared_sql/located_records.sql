SELECT *
FROM (SELECT DISTINCT * FROM scraped_addresses)
LEFT JOIN ref_location ON location_hash = upper(md5(address))

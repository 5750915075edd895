SELECT latitude, longitude, min(location_hash) AS point_hash
FROM ref_location
WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
GROUP BY ALL

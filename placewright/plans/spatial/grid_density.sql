SELECT
    floor(latitude * 10)::INTEGER AS cell_lat, floor(longitude * 10)::INTEGER AS cell_lng,
    count(*) AS locations, count(DISTINCT place_id) AS places
FROM ref_location
WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
GROUP BY cell_lat, cell_lng

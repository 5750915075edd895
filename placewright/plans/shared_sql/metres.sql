-- From (lat_a, lng_a) to (lat_b, lng_b); null unless both are on the globe.
CASE WHEN abs(lat_a) <= 90 AND abs(lat_b) <= 90 AND abs(lng_a) <= 180 AND abs(lng_b) <= 180 THEN
    2 * 6371000 * asin(sqrt(least(1,
        pow(sin(radians(abs(lat_b - lat_a)) / 2), 2)
        + sin(radians(90 - abs(lat_a))) * sin(radians(90 - abs(lat_b)))
        * pow(sin(radians(least(abs(lng_b - lng_a), 360 - abs(lng_b - lng_a))) / 2), 2))))
END

-- Ordered pairs of different points, including all that are up to 200 metres apart.
SELECT hash_a, hash_b, {{metres}} AS distance_m
FROM {{points}} AS a(lat_a, lng_a, hash_a)
JOIN {{points}} AS b(lat_b, lng_b, hash_b) ON lat_b BETWEEN lat_a - 0.002 AND lat_a + 0.002
WHERE hash_a <> hash_b

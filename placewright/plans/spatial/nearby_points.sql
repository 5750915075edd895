SELECT * FROM {{point_distances}} WHERE hash_a < hash_b AND distance_m <= 25

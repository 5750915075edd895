SELECT * FROM ref_location

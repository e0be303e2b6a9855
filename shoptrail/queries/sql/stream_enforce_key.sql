SELECT * EXCLUDE (place, equals_first) FROM key_arrivals WHERE pkey IS NOT NULL AND place = 1

SELECT DISTINCT * FROM air_quality

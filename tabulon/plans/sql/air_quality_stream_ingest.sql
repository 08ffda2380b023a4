SELECT DISTINCT *, CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS measured_on FROM air_quality WHERE try_strptime(date, '%Y-%m-%d') IS NOT NULL AND (o3_aqi IS NULL OR o3_aqi >= 0) AND (o3_1st_max_hour IS NULL OR o3_1st_max_hour BETWEEN 0 AND 23) AND (co_aqi IS NULL OR co_aqi >= 0) AND (co_1st_max_hour IS NULL OR co_1st_max_hour BETWEEN 0 AND 23) AND (so2_aqi IS NULL OR so2_aqi >= 0) AND (so2_1st_max_hour IS NULL OR so2_1st_max_hour BETWEEN 0 AND 23) AND (no2_aqi IS NULL OR no2_aqi >= 0) AND (no2_1st_max_hour IS NULL OR no2_1st_max_hour BETWEEN 0 AND 23)

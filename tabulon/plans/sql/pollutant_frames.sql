SELECT 'no2' AS pollutant, year, date, state, no2_mean AS mean, no2_1st_max_value AS max_value, no2_1st_max_hour AS max_hour, no2_aqi AS aqi FROM air_quality
UNION ALL
SELECT 'o3' AS pollutant, year, date, state, o3_mean AS mean, o3_1st_max_value AS max_value, o3_1st_max_hour AS max_hour, o3_aqi AS aqi FROM air_quality
UNION ALL
SELECT 'so2' AS pollutant, year, date, state, so2_mean AS mean, so2_1st_max_value AS max_value, so2_1st_max_hour AS max_hour, so2_aqi AS aqi FROM air_quality
UNION ALL
SELECT 'co' AS pollutant, year, date, state, co_mean AS mean, co_1st_max_value AS max_value, co_1st_max_hour AS max_hour, co_aqi AS aqi FROM air_quality

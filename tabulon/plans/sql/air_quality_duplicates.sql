SELECT date, address, state, county, city, o3_mean, o3_1st_max_value, o3_1st_max_hour, o3_aqi, co_mean, co_1st_max_value, co_1st_max_hour, co_aqi, so2_mean, so2_1st_max_value, so2_1st_max_hour, so2_aqi, no2_mean, no2_1st_max_value, no2_1st_max_hour, no2_aqi, year, month, day FROM (SELECT *, row_number() OVER (PARTITION BY date, address, state, county, city, o3_mean, o3_1st_max_value, o3_1st_max_hour, o3_aqi, co_mean, co_1st_max_value, co_1st_max_hour, co_aqi, so2_mean, so2_1st_max_value, so2_1st_max_hour, so2_aqi, no2_mean, no2_1st_max_value, no2_1st_max_hour, no2_aqi, year, month, day) AS rn FROM air_quality) WHERE rn > 1

SELECT date, address, state, county, city, coalesce(o3_mean::DOUBLE, (SELECT avg(o3_mean) FROM air_quality)) AS o3_mean, o3_1st_max_value, o3_1st_max_hour, o3_aqi, co_mean, co_1st_max_value, co_1st_max_hour, co_aqi, so2_mean, so2_1st_max_value, so2_1st_max_hour, so2_aqi, no2_mean, no2_1st_max_value, no2_1st_max_hour, no2_aqi, coalesce(year::DOUBLE, (SELECT avg(year) FROM air_quality)) AS year, coalesce(month::DOUBLE, (SELECT avg(month) FROM air_quality)) AS month, coalesce(day::DOUBLE, (SELECT avg(day) FROM air_quality)) AS day FROM air_quality

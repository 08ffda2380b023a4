SELECT 0::INTEGER AS position, 'date' AS column_name, 'string' AS data_type, count(date)::BIGINT AS non_null, count(*)::BIGINT AS num_rows FROM air_quality
UNION ALL
SELECT 1::INTEGER AS position, 'address' AS column_name, 'string' AS data_type, count(address)::BIGINT AS non_null, count(*)::BIGINT AS num_rows FROM air_quality
UNION ALL
SELECT 2::INTEGER AS position, 'state' AS column_name, 'string' AS data_type, count(state)::BIGINT AS non_null, count(*)::BIGINT AS num_rows FROM air_quality
UNION ALL
SELECT 3::INTEGER AS position, 'county' AS column_name, 'string' AS data_type, count(county)::BIGINT AS non_null, count(*)::BIGINT AS num_rows FROM air_quality
UNION ALL
SELECT 4::INTEGER AS position, 'city' AS column_name, 'string' AS data_type, count(city)::BIGINT AS non_null, count(*)::BIGINT AS num_rows FROM air_quality
UNION ALL
SELECT 5::INTEGER AS position, 'o3_mean' AS column_name, 'double' AS data_type, count(o3_mean)::BIGINT AS non_null, count(*)::BIGINT AS num_rows FROM air_quality
UNION ALL
SELECT 6::INTEGER AS position, 'o3_1st_max_value' AS column_name, 'double' AS data_type, count(o3_1st_max_value)::BIGINT AS non_null, count(*)::BIGINT AS num_rows FROM air_quality
UNION ALL
SELECT 7::INTEGER AS position, 'o3_1st_max_hour' AS column_name, 'bigint' AS data_type, count(o3_1st_max_hour)::BIGINT AS non_null, count(*)::BIGINT AS num_rows FROM air_quality
UNION ALL
SELECT 8::INTEGER AS position, 'o3_aqi' AS column_name, 'bigint' AS data_type, count(o3_aqi)::BIGINT AS non_null, count(*)::BIGINT AS num_rows FROM air_quality
UNION ALL
SELECT 9::INTEGER AS position, 'co_mean' AS column_name, 'double' AS data_type, count(co_mean)::BIGINT AS non_null, count(*)::BIGINT AS num_rows FROM air_quality
UNION ALL
SELECT 10::INTEGER AS position, 'co_1st_max_value' AS column_name, 'double' AS data_type, count(co_1st_max_value)::BIGINT AS non_null, count(*)::BIGINT AS num_rows FROM air_quality
UNION ALL
SELECT 11::INTEGER AS position, 'co_1st_max_hour' AS column_name, 'bigint' AS data_type, count(co_1st_max_hour)::BIGINT AS non_null, count(*)::BIGINT AS num_rows FROM air_quality
UNION ALL
SELECT 12::INTEGER AS position, 'co_aqi' AS column_name, 'bigint' AS data_type, count(co_aqi)::BIGINT AS non_null, count(*)::BIGINT AS num_rows FROM air_quality
UNION ALL
SELECT 13::INTEGER AS position, 'so2_mean' AS column_name, 'double' AS data_type, count(so2_mean)::BIGINT AS non_null, count(*)::BIGINT AS num_rows FROM air_quality
UNION ALL
SELECT 14::INTEGER AS position, 'so2_1st_max_value' AS column_name, 'double' AS data_type, count(so2_1st_max_value)::BIGINT AS non_null, count(*)::BIGINT AS num_rows FROM air_quality
UNION ALL
SELECT 15::INTEGER AS position, 'so2_1st_max_hour' AS column_name, 'bigint' AS data_type, count(so2_1st_max_hour)::BIGINT AS non_null, count(*)::BIGINT AS num_rows FROM air_quality
UNION ALL
SELECT 16::INTEGER AS position, 'so2_aqi' AS column_name, 'bigint' AS data_type, count(so2_aqi)::BIGINT AS non_null, count(*)::BIGINT AS num_rows FROM air_quality
UNION ALL
SELECT 17::INTEGER AS position, 'no2_mean' AS column_name, 'double' AS data_type, count(no2_mean)::BIGINT AS non_null, count(*)::BIGINT AS num_rows FROM air_quality
UNION ALL
SELECT 18::INTEGER AS position, 'no2_1st_max_value' AS column_name, 'double' AS data_type, count(no2_1st_max_value)::BIGINT AS non_null, count(*)::BIGINT AS num_rows FROM air_quality
UNION ALL
SELECT 19::INTEGER AS position, 'no2_1st_max_hour' AS column_name, 'bigint' AS data_type, count(no2_1st_max_hour)::BIGINT AS non_null, count(*)::BIGINT AS num_rows FROM air_quality
UNION ALL
SELECT 20::INTEGER AS position, 'no2_aqi' AS column_name, 'bigint' AS data_type, count(no2_aqi)::BIGINT AS non_null, count(*)::BIGINT AS num_rows FROM air_quality
UNION ALL
SELECT 21::INTEGER AS position, 'year' AS column_name, 'bigint' AS data_type, count(year)::BIGINT AS non_null, count(*)::BIGINT AS num_rows FROM air_quality
UNION ALL
SELECT 22::INTEGER AS position, 'month' AS column_name, 'bigint' AS data_type, count(month)::BIGINT AS non_null, count(*)::BIGINT AS num_rows FROM air_quality
UNION ALL
SELECT 23::INTEGER AS position, 'day' AS column_name, 'bigint' AS data_type, count(day)::BIGINT AS non_null, count(*)::BIGINT AS num_rows FROM air_quality

SELECT 'o3_mean' AS column_name, count(o3_mean)::BIGINT AS non_null, avg(o3_mean)::DOUBLE AS mean FROM air_quality
UNION ALL
SELECT 'o3_1st_max_value' AS column_name, count(o3_1st_max_value)::BIGINT AS non_null, avg(o3_1st_max_value)::DOUBLE AS mean FROM air_quality
UNION ALL
SELECT 'o3_1st_max_hour' AS column_name, count(o3_1st_max_hour)::BIGINT AS non_null, avg(o3_1st_max_hour)::DOUBLE AS mean FROM air_quality
UNION ALL
SELECT 'o3_aqi' AS column_name, count(o3_aqi)::BIGINT AS non_null, avg(o3_aqi)::DOUBLE AS mean FROM air_quality
UNION ALL
SELECT 'co_mean' AS column_name, count(co_mean)::BIGINT AS non_null, avg(co_mean)::DOUBLE AS mean FROM air_quality
UNION ALL
SELECT 'co_1st_max_value' AS column_name, count(co_1st_max_value)::BIGINT AS non_null, avg(co_1st_max_value)::DOUBLE AS mean FROM air_quality
UNION ALL
SELECT 'co_1st_max_hour' AS column_name, count(co_1st_max_hour)::BIGINT AS non_null, avg(co_1st_max_hour)::DOUBLE AS mean FROM air_quality
UNION ALL
SELECT 'co_aqi' AS column_name, count(co_aqi)::BIGINT AS non_null, avg(co_aqi)::DOUBLE AS mean FROM air_quality
UNION ALL
SELECT 'so2_mean' AS column_name, count(so2_mean)::BIGINT AS non_null, avg(so2_mean)::DOUBLE AS mean FROM air_quality
UNION ALL
SELECT 'so2_1st_max_value' AS column_name, count(so2_1st_max_value)::BIGINT AS non_null, avg(so2_1st_max_value)::DOUBLE AS mean FROM air_quality
UNION ALL
SELECT 'so2_1st_max_hour' AS column_name, count(so2_1st_max_hour)::BIGINT AS non_null, avg(so2_1st_max_hour)::DOUBLE AS mean FROM air_quality
UNION ALL
SELECT 'so2_aqi' AS column_name, count(so2_aqi)::BIGINT AS non_null, avg(so2_aqi)::DOUBLE AS mean FROM air_quality
UNION ALL
SELECT 'no2_mean' AS column_name, count(no2_mean)::BIGINT AS non_null, avg(no2_mean)::DOUBLE AS mean FROM air_quality
UNION ALL
SELECT 'no2_1st_max_value' AS column_name, count(no2_1st_max_value)::BIGINT AS non_null, avg(no2_1st_max_value)::DOUBLE AS mean FROM air_quality
UNION ALL
SELECT 'no2_1st_max_hour' AS column_name, count(no2_1st_max_hour)::BIGINT AS non_null, avg(no2_1st_max_hour)::DOUBLE AS mean FROM air_quality
UNION ALL
SELECT 'no2_aqi' AS column_name, count(no2_aqi)::BIGINT AS non_null, avg(no2_aqi)::DOUBLE AS mean FROM air_quality
UNION ALL
SELECT 'year' AS column_name, count(year)::BIGINT AS non_null, avg(year)::DOUBLE AS mean FROM air_quality
UNION ALL
SELECT 'month' AS column_name, count(month)::BIGINT AS non_null, avg(month)::DOUBLE AS mean FROM air_quality
UNION ALL
SELECT 'day' AS column_name, count(day)::BIGINT AS non_null, avg(day)::DOUBLE AS mean FROM air_quality

WITH m_state AS (SELECT state AS v FROM air_quality WHERE state IS NOT NULL GROUP BY state ORDER BY count(*) DESC, state ASC LIMIT 1),
m_county AS (SELECT county AS v FROM air_quality WHERE county IS NOT NULL GROUP BY county ORDER BY count(*) DESC, county ASC LIMIT 1),
m_city AS (SELECT city AS v FROM air_quality WHERE city IS NOT NULL GROUP BY city ORDER BY count(*) DESC, city ASC LIMIT 1),
f AS (SELECT date, address, coalesce(state, (SELECT v FROM m_state)) AS state, coalesce(county, (SELECT v FROM m_county)) AS county, coalesce(city, (SELECT v FROM m_city)) AS city, coalesce(o3_mean::DOUBLE, (SELECT avg(o3_mean) FROM air_quality)) AS o3_mean, o3_1st_max_value, o3_1st_max_hour, o3_aqi, co_mean, co_1st_max_value, co_1st_max_hour, co_aqi, so2_mean, so2_1st_max_value, so2_1st_max_hour, so2_aqi, no2_mean, no2_1st_max_value, no2_1st_max_hour, no2_aqi, coalesce(year::DOUBLE, (SELECT avg(year) FROM air_quality)) AS year, coalesce(month::DOUBLE, (SELECT avg(month) FROM air_quality)) AS month, coalesce(day::DOUBLE, (SELECT avg(day) FROM air_quality)) AS day FROM air_quality),
fq AS (SELECT quantile_cont(no2_aqi, 0.99) AS no2_aqi_q99, quantile_cont(o3_aqi, 0.99) AS o3_aqi_q99, quantile_cont(so2_aqi, 0.99) AS so2_aqi_q99, quantile_cont(co_aqi, 0.99) AS co_aqi_q99 FROM f),
ft AS (SELECT f.* FROM f CROSS JOIN fq WHERE (f.no2_aqi IS NULL OR f.no2_aqi <= fq.no2_aqi_q99) AND (f.o3_aqi IS NULL OR f.o3_aqi <= fq.o3_aqi_q99) AND (f.so2_aqi IS NULL OR f.so2_aqi <= fq.so2_aqi_q99) AND (f.co_aqi IS NULL OR f.co_aqi <= fq.co_aqi_q99))
SELECT CAST(strptime(date, '%Y-%m-%d') AS DATE) AS date, address, state, county, city, o3_mean, o3_1st_max_value, o3_1st_max_hour, o3_aqi, co_mean, co_1st_max_value, co_1st_max_hour, co_aqi, so2_mean, so2_1st_max_value, so2_1st_max_hour, so2_aqi, no2_mean, no2_1st_max_value, no2_1st_max_hour, no2_aqi, year, month, day FROM ft

WITH m_state AS (SELECT state AS v FROM air_quality WHERE state IS NOT NULL GROUP BY state ORDER BY count(*) DESC, state ASC LIMIT 1),
m_county AS (SELECT county AS v FROM air_quality WHERE county IS NOT NULL GROUP BY county ORDER BY count(*) DESC, county ASC LIMIT 1),
m_city AS (SELECT city AS v FROM air_quality WHERE city IS NOT NULL GROUP BY city ORDER BY count(*) DESC, city ASC LIMIT 1)
SELECT date, address, coalesce(state, (SELECT v FROM m_state)) AS state, coalesce(county, (SELECT v FROM m_county)) AS county, coalesce(city, (SELECT v FROM m_city)) AS city, o3_mean, o3_1st_max_value, o3_1st_max_hour, o3_aqi, co_mean, co_1st_max_value, co_1st_max_hour, co_aqi, so2_mean, so2_1st_max_value, so2_1st_max_hour, so2_aqi, no2_mean, no2_1st_max_value, no2_1st_max_hour, no2_aqi, year, month, day FROM air_quality

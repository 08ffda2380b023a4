WITH q AS (SELECT quantile_cont(no2_aqi, 0.99) AS no2_aqi_q99, quantile_cont(o3_aqi, 0.99) AS o3_aqi_q99, quantile_cont(so2_aqi, 0.99) AS so2_aqi_q99, quantile_cont(co_aqi, 0.99) AS co_aqi_q99 FROM air_quality)
SELECT 'no2' AS pollutant, q.no2_aqi_q99::DOUBLE AS threshold, a.no2_aqi AS aqi, a.date, a.address, a.state, a.county, a.city FROM air_quality AS a CROSS JOIN q WHERE a.no2_aqi > q.no2_aqi_q99
UNION ALL
SELECT 'o3' AS pollutant, q.o3_aqi_q99::DOUBLE AS threshold, a.o3_aqi AS aqi, a.date, a.address, a.state, a.county, a.city FROM air_quality AS a CROSS JOIN q WHERE a.o3_aqi > q.o3_aqi_q99
UNION ALL
SELECT 'so2' AS pollutant, q.so2_aqi_q99::DOUBLE AS threshold, a.so2_aqi AS aqi, a.date, a.address, a.state, a.county, a.city FROM air_quality AS a CROSS JOIN q WHERE a.so2_aqi > q.so2_aqi_q99
UNION ALL
SELECT 'co' AS pollutant, q.co_aqi_q99::DOUBLE AS threshold, a.co_aqi AS aqi, a.date, a.address, a.state, a.county, a.city FROM air_quality AS a CROSS JOIN q WHERE a.co_aqi > q.co_aqi_q99

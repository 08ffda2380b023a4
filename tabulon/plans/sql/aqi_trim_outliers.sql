WITH q AS (SELECT quantile_cont(no2_aqi, 0.99) AS no2_aqi_q99, quantile_cont(o3_aqi, 0.99) AS o3_aqi_q99, quantile_cont(so2_aqi, 0.99) AS so2_aqi_q99, quantile_cont(co_aqi, 0.99) AS co_aqi_q99 FROM air_quality),
t AS (SELECT a.* FROM air_quality AS a CROSS JOIN q WHERE (a.no2_aqi IS NULL OR a.no2_aqi <= q.no2_aqi_q99) AND (a.o3_aqi IS NULL OR a.o3_aqi <= q.o3_aqi_q99) AND (a.so2_aqi IS NULL OR a.so2_aqi <= q.so2_aqi_q99) AND (a.co_aqi IS NULL OR a.co_aqi <= q.co_aqi_q99))
SELECT * FROM t

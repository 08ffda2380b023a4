WITH q AS (SELECT quantile_cont(no2_aqi, 0.99) AS no2_aqi_q99, quantile_cont(o3_aqi, 0.99) AS o3_aqi_q99, quantile_cont(so2_aqi, 0.99) AS so2_aqi_q99, quantile_cont(co_aqi, 0.99) AS co_aqi_q99 FROM air_quality),
t AS (SELECT a.* FROM air_quality AS a CROSS JOIN q WHERE (a.no2_aqi IS NULL OR a.no2_aqi <= q.no2_aqi_q99) AND (a.o3_aqi IS NULL OR a.o3_aqi <= q.o3_aqi_q99) AND (a.so2_aqi IS NULL OR a.so2_aqi <= q.so2_aqi_q99) AND (a.co_aqi IS NULL OR a.co_aqi <= q.co_aqi_q99)),
v AS (SELECT 'no2_aqi' AS measure, year, no2_aqi AS value FROM t WHERE year IS NOT NULL AND no2_aqi IS NOT NULL
UNION ALL
SELECT 'o3_aqi' AS measure, year, o3_aqi AS value FROM t WHERE year IS NOT NULL AND o3_aqi IS NOT NULL
UNION ALL
SELECT 'so2_aqi' AS measure, year, so2_aqi AS value FROM t WHERE year IS NOT NULL AND so2_aqi IS NOT NULL
UNION ALL
SELECT 'co_aqi' AS measure, year, co_aqi AS value FROM t WHERE year IS NOT NULL AND co_aqi IS NOT NULL)
SELECT measure, year, count(*)::BIGINT AS n, avg(value)::DOUBLE AS mean, min(value) AS min, max(value) AS max FROM v GROUP BY measure, year

WITH q AS (SELECT quantile_cont(no2_aqi, 0.99) AS no2_aqi_q99, quantile_cont(o3_aqi, 0.99) AS o3_aqi_q99, quantile_cont(so2_aqi, 0.99) AS so2_aqi_q99, quantile_cont(co_aqi, 0.99) AS co_aqi_q99 FROM air_quality),
t AS (SELECT a.* FROM air_quality AS a CROSS JOIN q WHERE (a.no2_aqi IS NULL OR a.no2_aqi <= q.no2_aqi_q99) AND (a.o3_aqi IS NULL OR a.o3_aqi <= q.o3_aqi_q99) AND (a.so2_aqi IS NULL OR a.so2_aqi <= q.so2_aqi_q99) AND (a.co_aqi IS NULL OR a.co_aqi <= q.co_aqi_q99)),
v AS (SELECT 'no2_mean' AS measure, state, no2_mean AS value FROM t WHERE state IS NOT NULL AND no2_mean IS NOT NULL
UNION ALL
SELECT 'o3_mean' AS measure, state, o3_mean AS value FROM t WHERE state IS NOT NULL AND o3_mean IS NOT NULL
UNION ALL
SELECT 'so2_mean' AS measure, state, so2_mean AS value FROM t WHERE state IS NOT NULL AND so2_mean IS NOT NULL
UNION ALL
SELECT 'co_mean' AS measure, state, co_mean AS value FROM t WHERE state IS NOT NULL AND co_mean IS NOT NULL),
s AS (SELECT measure, state, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS sd FROM v GROUP BY measure, state)
SELECT measure, state, n::BIGINT AS n, mean::DOUBLE AS mean, CASE WHEN n > 1 THEN mean - 1.959963984540054 * sd / sqrt(n) END AS lo, CASE WHEN n > 1 THEN mean + 1.959963984540054 * sd / sqrt(n) END AS hi FROM s

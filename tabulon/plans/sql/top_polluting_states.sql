WITH q AS (SELECT quantile_cont(no2_aqi, 0.99) AS no2_aqi_q99, quantile_cont(o3_aqi, 0.99) AS o3_aqi_q99, quantile_cont(so2_aqi, 0.99) AS so2_aqi_q99, quantile_cont(co_aqi, 0.99) AS co_aqi_q99 FROM air_quality),
t AS (SELECT a.* FROM air_quality AS a CROSS JOIN q WHERE (a.no2_aqi IS NULL OR a.no2_aqi <= q.no2_aqi_q99) AND (a.o3_aqi IS NULL OR a.o3_aqi <= q.o3_aqi_q99) AND (a.so2_aqi IS NULL OR a.so2_aqi <= q.so2_aqi_q99) AND (a.co_aqi IS NULL OR a.co_aqi <= q.co_aqi_q99)),
sm AS (SELECT state, avg(no2_aqi)::DOUBLE AS no2_aqi_mean, avg(o3_aqi)::DOUBLE AS o3_aqi_mean, avg(so2_aqi)::DOUBLE AS so2_aqi_mean, avg(co_aqi)::DOUBLE AS co_aqi_mean FROM t WHERE state IS NOT NULL GROUP BY state),
l AS (SELECT 'no2_aqi' AS measure, state, no2_aqi_mean AS mean FROM sm WHERE no2_aqi_mean IS NOT NULL
UNION ALL
SELECT 'o3_aqi' AS measure, state, o3_aqi_mean AS mean FROM sm WHERE o3_aqi_mean IS NOT NULL
UNION ALL
SELECT 'so2_aqi' AS measure, state, so2_aqi_mean AS mean FROM sm WHERE so2_aqi_mean IS NOT NULL
UNION ALL
SELECT 'co_aqi' AS measure, state, co_aqi_mean AS mean FROM sm WHERE co_aqi_mean IS NOT NULL),
rk AS (SELECT measure, row_number() OVER (PARTITION BY measure ORDER BY mean DESC, state ASC)::INTEGER AS rank, state, mean FROM l)
SELECT measure, rank, state, mean FROM rk WHERE rank <= 10

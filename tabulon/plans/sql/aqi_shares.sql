WITH q AS (SELECT quantile_cont(no2_aqi, 0.99) AS no2_aqi_q99, quantile_cont(o3_aqi, 0.99) AS o3_aqi_q99, quantile_cont(so2_aqi, 0.99) AS so2_aqi_q99, quantile_cont(co_aqi, 0.99) AS co_aqi_q99 FROM air_quality),
t AS (SELECT a.* FROM air_quality AS a CROSS JOIN q WHERE (a.no2_aqi IS NULL OR a.no2_aqi <= q.no2_aqi_q99) AND (a.o3_aqi IS NULL OR a.o3_aqi <= q.o3_aqi_q99) AND (a.so2_aqi IS NULL OR a.so2_aqi <= q.so2_aqi_q99) AND (a.co_aqi IS NULL OR a.co_aqi <= q.co_aqi_q99)),
c AS (SELECT * FROM t WHERE state IS NOT NULL AND date IS NOT NULL AND no2_aqi IS NOT NULL AND o3_aqi IS NOT NULL AND so2_aqi IS NOT NULL AND co_aqi IS NOT NULL),
s AS (SELECT sum(no2_aqi) AS no2_aqi, sum(o3_aqi) AS o3_aqi, sum(so2_aqi) AS so2_aqi, sum(co_aqi) AS co_aqi FROM c),
tot AS (SELECT coalesce(no2_aqi, 0) + coalesce(o3_aqi, 0) + coalesce(so2_aqi, 0) + coalesce(co_aqi, 0) AS total FROM s)
SELECT 'no2_aqi' AS measure, s.no2_aqi::BIGINT AS total, CASE WHEN tot.total <> 0 THEN s.no2_aqi::DOUBLE / tot.total::DOUBLE END AS share FROM s CROSS JOIN tot
UNION ALL
SELECT 'o3_aqi' AS measure, s.o3_aqi::BIGINT AS total, CASE WHEN tot.total <> 0 THEN s.o3_aqi::DOUBLE / tot.total::DOUBLE END AS share FROM s CROSS JOIN tot
UNION ALL
SELECT 'so2_aqi' AS measure, s.so2_aqi::BIGINT AS total, CASE WHEN tot.total <> 0 THEN s.so2_aqi::DOUBLE / tot.total::DOUBLE END AS share FROM s CROSS JOIN tot
UNION ALL
SELECT 'co_aqi' AS measure, s.co_aqi::BIGINT AS total, CASE WHEN tot.total <> 0 THEN s.co_aqi::DOUBLE / tot.total::DOUBLE END AS share FROM s CROSS JOIN tot

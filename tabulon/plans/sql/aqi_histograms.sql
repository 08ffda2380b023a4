WITH q AS (SELECT quantile_cont(no2_aqi, 0.99) AS no2_aqi_q99, quantile_cont(o3_aqi, 0.99) AS o3_aqi_q99, quantile_cont(so2_aqi, 0.99) AS so2_aqi_q99, quantile_cont(co_aqi, 0.99) AS co_aqi_q99 FROM air_quality),
t AS (SELECT a.* FROM air_quality AS a CROSS JOIN q WHERE (a.no2_aqi IS NULL OR a.no2_aqi <= q.no2_aqi_q99) AND (a.o3_aqi IS NULL OR a.o3_aqi <= q.o3_aqi_q99) AND (a.so2_aqi IS NULL OR a.so2_aqi <= q.so2_aqi_q99) AND (a.co_aqi IS NULL OR a.co_aqi <= q.co_aqi_q99)),
v AS (SELECT 'no2_aqi' AS measure, no2_aqi::DOUBLE AS value FROM t WHERE no2_aqi IS NOT NULL
UNION ALL
SELECT 'o3_aqi' AS measure, o3_aqi::DOUBLE AS value FROM t WHERE o3_aqi IS NOT NULL
UNION ALL
SELECT 'so2_aqi' AS measure, so2_aqi::DOUBLE AS value FROM t WHERE so2_aqi IS NOT NULL
UNION ALL
SELECT 'co_aqi' AS measure, co_aqi::DOUBLE AS value FROM t WHERE co_aqi IS NOT NULL),
r AS (SELECT measure, CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo, CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi FROM v GROUP BY measure),
r2 AS (SELECT measure, lo, (hi - lo) / 10.0 AS wd FROM r),
b AS (SELECT v.measure, least(floor((v.value - r2.lo) / r2.wd), 9)::INTEGER AS bin FROM v JOIN r2 USING (measure)),
cnt AS (SELECT measure, bin, count(*) AS n FROM b GROUP BY measure, bin),
g AS (SELECT measure, lo, wd, unnest(range(10))::INTEGER AS bin FROM r2)
SELECT g.measure, g.bin, g.lo + g.bin * g.wd AS lo, g.lo + (g.bin + 1) * g.wd AS hi, coalesce(cnt.n, 0)::BIGINT AS n FROM g LEFT JOIN cnt ON g.measure = cnt.measure AND g.bin = cnt.bin

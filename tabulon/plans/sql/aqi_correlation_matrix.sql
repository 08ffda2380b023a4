WITH q AS (SELECT quantile_cont(no2_aqi, 0.99) AS no2_aqi_q99, quantile_cont(o3_aqi, 0.99) AS o3_aqi_q99, quantile_cont(so2_aqi, 0.99) AS so2_aqi_q99, quantile_cont(co_aqi, 0.99) AS co_aqi_q99 FROM air_quality),
t AS (SELECT a.* FROM air_quality AS a CROSS JOIN q WHERE (a.no2_aqi IS NULL OR a.no2_aqi <= q.no2_aqi_q99) AND (a.o3_aqi IS NULL OR a.o3_aqi <= q.o3_aqi_q99) AND (a.so2_aqi IS NULL OR a.so2_aqi <= q.so2_aqi_q99) AND (a.co_aqi IS NULL OR a.co_aqi <= q.co_aqi_q99)),
c AS (SELECT * FROM t WHERE state IS NOT NULL AND date IS NOT NULL AND no2_aqi IS NOT NULL AND o3_aqi IS NOT NULL AND so2_aqi IS NOT NULL AND co_aqi IS NOT NULL)
SELECT 'no2_aqi' AS col_x, 'no2_aqi' AS col_y, (CASE WHEN var_pop(no2_aqi) > 0 THEN 1.0 END)::DOUBLE AS r FROM c
UNION ALL
SELECT 'no2_aqi' AS col_x, 'o3_aqi' AS col_y, (CASE WHEN count(*) >= 2 AND var_pop(no2_aqi) > 0 AND var_pop(o3_aqi) > 0 THEN corr(no2_aqi, o3_aqi) END)::DOUBLE AS r FROM c
UNION ALL
SELECT 'no2_aqi' AS col_x, 'so2_aqi' AS col_y, (CASE WHEN count(*) >= 2 AND var_pop(no2_aqi) > 0 AND var_pop(so2_aqi) > 0 THEN corr(no2_aqi, so2_aqi) END)::DOUBLE AS r FROM c
UNION ALL
SELECT 'no2_aqi' AS col_x, 'co_aqi' AS col_y, (CASE WHEN count(*) >= 2 AND var_pop(no2_aqi) > 0 AND var_pop(co_aqi) > 0 THEN corr(no2_aqi, co_aqi) END)::DOUBLE AS r FROM c
UNION ALL
SELECT 'o3_aqi' AS col_x, 'no2_aqi' AS col_y, (CASE WHEN count(*) >= 2 AND var_pop(o3_aqi) > 0 AND var_pop(no2_aqi) > 0 THEN corr(o3_aqi, no2_aqi) END)::DOUBLE AS r FROM c
UNION ALL
SELECT 'o3_aqi' AS col_x, 'o3_aqi' AS col_y, (CASE WHEN var_pop(o3_aqi) > 0 THEN 1.0 END)::DOUBLE AS r FROM c
UNION ALL
SELECT 'o3_aqi' AS col_x, 'so2_aqi' AS col_y, (CASE WHEN count(*) >= 2 AND var_pop(o3_aqi) > 0 AND var_pop(so2_aqi) > 0 THEN corr(o3_aqi, so2_aqi) END)::DOUBLE AS r FROM c
UNION ALL
SELECT 'o3_aqi' AS col_x, 'co_aqi' AS col_y, (CASE WHEN count(*) >= 2 AND var_pop(o3_aqi) > 0 AND var_pop(co_aqi) > 0 THEN corr(o3_aqi, co_aqi) END)::DOUBLE AS r FROM c
UNION ALL
SELECT 'so2_aqi' AS col_x, 'no2_aqi' AS col_y, (CASE WHEN count(*) >= 2 AND var_pop(so2_aqi) > 0 AND var_pop(no2_aqi) > 0 THEN corr(so2_aqi, no2_aqi) END)::DOUBLE AS r FROM c
UNION ALL
SELECT 'so2_aqi' AS col_x, 'o3_aqi' AS col_y, (CASE WHEN count(*) >= 2 AND var_pop(so2_aqi) > 0 AND var_pop(o3_aqi) > 0 THEN corr(so2_aqi, o3_aqi) END)::DOUBLE AS r FROM c
UNION ALL
SELECT 'so2_aqi' AS col_x, 'so2_aqi' AS col_y, (CASE WHEN var_pop(so2_aqi) > 0 THEN 1.0 END)::DOUBLE AS r FROM c
UNION ALL
SELECT 'so2_aqi' AS col_x, 'co_aqi' AS col_y, (CASE WHEN count(*) >= 2 AND var_pop(so2_aqi) > 0 AND var_pop(co_aqi) > 0 THEN corr(so2_aqi, co_aqi) END)::DOUBLE AS r FROM c
UNION ALL
SELECT 'co_aqi' AS col_x, 'no2_aqi' AS col_y, (CASE WHEN count(*) >= 2 AND var_pop(co_aqi) > 0 AND var_pop(no2_aqi) > 0 THEN corr(co_aqi, no2_aqi) END)::DOUBLE AS r FROM c
UNION ALL
SELECT 'co_aqi' AS col_x, 'o3_aqi' AS col_y, (CASE WHEN count(*) >= 2 AND var_pop(co_aqi) > 0 AND var_pop(o3_aqi) > 0 THEN corr(co_aqi, o3_aqi) END)::DOUBLE AS r FROM c
UNION ALL
SELECT 'co_aqi' AS col_x, 'so2_aqi' AS col_y, (CASE WHEN count(*) >= 2 AND var_pop(co_aqi) > 0 AND var_pop(so2_aqi) > 0 THEN corr(co_aqi, so2_aqi) END)::DOUBLE AS r FROM c
UNION ALL
SELECT 'co_aqi' AS col_x, 'co_aqi' AS col_y, (CASE WHEN var_pop(co_aqi) > 0 THEN 1.0 END)::DOUBLE AS r FROM c

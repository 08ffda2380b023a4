WITH q AS (SELECT quantile_cont(no2_aqi, 0.99) AS no2_aqi_q99, quantile_cont(o3_aqi, 0.99) AS o3_aqi_q99, quantile_cont(so2_aqi, 0.99) AS so2_aqi_q99, quantile_cont(co_aqi, 0.99) AS co_aqi_q99 FROM air_quality),
t AS (SELECT a.* FROM air_quality AS a CROSS JOIN q WHERE (a.no2_aqi IS NULL OR a.no2_aqi <= q.no2_aqi_q99) AND (a.o3_aqi IS NULL OR a.o3_aqi <= q.o3_aqi_q99) AND (a.so2_aqi IS NULL OR a.so2_aqi <= q.so2_aqi_q99) AND (a.co_aqi IS NULL OR a.co_aqi <= q.co_aqi_q99)),
v AS (SELECT 'no2_aqi' AS measure, year, no2_aqi AS value FROM t WHERE year IS NOT NULL AND no2_aqi IS NOT NULL
UNION ALL
SELECT 'o3_aqi' AS measure, year, o3_aqi AS value FROM t WHERE year IS NOT NULL AND o3_aqi IS NOT NULL
UNION ALL
SELECT 'so2_aqi' AS measure, year, so2_aqi AS value FROM t WHERE year IS NOT NULL AND so2_aqi IS NOT NULL
UNION ALL
SELECT 'co_aqi' AS measure, year, co_aqi AS value FROM t WHERE year IS NOT NULL AND co_aqi IS NOT NULL),
f AS (SELECT measure, year, count(*) AS n, quantile_cont(value, 0.25)::DOUBLE AS q1, quantile_cont(value, 0.5)::DOUBLE AS median, quantile_cont(value, 0.75)::DOUBLE AS q3 FROM v GROUP BY measure, year),
wk AS (SELECT f.measure, f.year, least(f.q1, min(CASE WHEN v.value >= f.q1 - 1.5 * (f.q3 - f.q1) THEN v.value END)::DOUBLE) AS whisker_low, greatest(f.q3, max(CASE WHEN v.value <= f.q3 + 1.5 * (f.q3 - f.q1) THEN v.value END)::DOUBLE) AS whisker_high FROM v JOIN f ON v.measure = f.measure AND v.year = f.year GROUP BY f.measure, f.year, f.q1, f.q3),
o AS (SELECT v.measure, v.year, count(*) FILTER (WHERE v.value < wk.whisker_low OR v.value > wk.whisker_high) AS num_outliers FROM v JOIN wk ON v.measure = wk.measure AND v.year = wk.year GROUP BY v.measure, v.year)
SELECT f.measure, f.year, f.n::BIGINT AS n, f.q1, f.median, f.q3, wk.whisker_low, wk.whisker_high, o.num_outliers::BIGINT AS num_outliers FROM f JOIN wk ON f.measure = wk.measure AND f.year = wk.year JOIN o ON f.measure = o.measure AND f.year = o.year

WITH q AS (SELECT quantile_cont(no2_aqi, 0.99) AS no2_aqi_q99, quantile_cont(o3_aqi, 0.99) AS o3_aqi_q99, quantile_cont(so2_aqi, 0.99) AS so2_aqi_q99, quantile_cont(co_aqi, 0.99) AS co_aqi_q99 FROM air_quality),
t AS (SELECT a.* FROM air_quality AS a CROSS JOIN q WHERE (a.no2_aqi IS NULL OR a.no2_aqi <= q.no2_aqi_q99) AND (a.o3_aqi IS NULL OR a.o3_aqi <= q.o3_aqi_q99) AND (a.so2_aqi IS NULL OR a.so2_aqi <= q.so2_aqi_q99) AND (a.co_aqi IS NULL OR a.co_aqi <= q.co_aqi_q99)),
d AS (SELECT year(CAST(strptime(date, '%Y-%m-%d') AS DATE)) AS y, no2_aqi, o3_aqi, so2_aqi, co_aqi FROM t),
m AS (SELECT y, avg(no2_aqi)::DOUBLE AS no2_aqi_mean, avg(o3_aqi)::DOUBLE AS o3_aqi_mean, avg(so2_aqi)::DOUBLE AS so2_aqi_mean, avg(co_aqi)::DOUBLE AS co_aqi_mean FROM d WHERE y IS NOT NULL GROUP BY y),
g AS (SELECT unnest(range(min(y), max(y) + 1)) AS y FROM m)
SELECT make_date(g.y::BIGINT, 12, 31) AS period_end, m.no2_aqi_mean, m.o3_aqi_mean, m.so2_aqi_mean, m.co_aqi_mean FROM g LEFT JOIN m ON g.y = m.y

WITH q AS (SELECT quantile_cont(no2_aqi, 0.99) AS n, quantile_cont(o3_aqi, 0.99) AS o, quantile_cont(so2_aqi, 0.99) AS s, quantile_cont(co_aqi, 0.99) AS c FROM air_quality),
t AS (SELECT a.*, year(try_strptime(date, '%Y-%m-%d')) AS y FROM air_quality a, q
  WHERE coalesce(no2_aqi <= n, true) AND coalesce(o3_aqi <= o, true) AND coalesce(so2_aqi <= s, true) AND coalesce(co_aqi <= c, true)),
m AS (SELECT measure, state, county, y, avg(v) AS mean FROM (
    SELECT state, county, y, unnest(['no2_aqi', 'o3_aqi', 'so2_aqi', 'co_aqi']) AS measure, unnest([no2_aqi, o3_aqi, so2_aqi, co_aqi]) AS v FROM t)
  WHERE v IS NOT NULL AND state IS NOT NULL AND county IS NOT NULL AND y IS NOT NULL GROUP BY ALL),
p AS (SELECT measure, state, county, median((b.mean - a.mean) / (b.y - a.y)) AS slope, sum(sign(b.mean - a.mean)) AS s
  FROM m a JOIN m b USING (measure, state, county) WHERE a.y < b.y GROUP BY ALL),
k AS (SELECT measure, state, county, count(*) AS n FROM m GROUP BY ALL),
z AS (SELECT *, (s - sign(s)) / sqrt(n * (n - 1) * (2 * n + 5) / 18) AS z FROM p JOIN k USING (measure, state, county))
SELECT measure, state, county, n AS num_years, slope, CASE WHEN z > 1.96 THEN 'rising' WHEN z < -1.96 THEN 'falling' ELSE 'none' END AS trend FROM z

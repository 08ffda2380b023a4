WITH d AS (SELECT measure, address, day, max(v) AS aqi FROM (
    SELECT address, CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS day,
      unnest(['no2_aqi', 'o3_aqi', 'so2_aqi', 'co_aqi']) AS measure, unnest([no2_aqi, o3_aqi, so2_aqi, co_aqi]) AS v FROM air_quality)
  WHERE v IS NOT NULL AND address IS NOT NULL AND day IS NOT NULL GROUP BY ALL),
n AS (SELECT a.measure, a.address, a.day, a.aqi, b.aqi AS near FROM d a JOIN d b
  ON a.measure = b.measure AND a.address = b.address AND b.day BETWEEN a.day - 30 AND a.day + 30),
m AS (SELECT measure, address, day, aqi, median(near) AS median_aqi, list(near) AS nears FROM n GROUP BY ALL),
s AS (SELECT measure, address, day, aqi, median_aqi, list_median(list_transform(nears, lambda x: abs(x - median_aqi))) AS mad FROM m)
SELECT * FROM s WHERE aqi - median_aqi > 10 * greatest(mad, 1)

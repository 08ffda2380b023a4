WITH d AS (
  SELECT state, county, try_strptime(date, '%Y-%m-%d') AS day, max(no2_aqi) AS no2, max(o3_aqi) AS o3, max(so2_aqi) AS so2, max(co_aqi) AS co
  FROM air_quality WHERE state IS NOT NULL AND county IS NOT NULL AND try_strptime(date, '%Y-%m-%d') IS NOT NULL GROUP BY ALL),
a AS (SELECT *, greatest(no2, o3, so2, co) AS aqi FROM d)
SELECT state, county, year(day)::INTEGER AS year, count(*) AS num_days,
  count(*) FILTER (aqi <= 50) AS good_days, count(*) FILTER (aqi > 50 AND aqi <= 100) AS moderate_days,
  count(*) FILTER (aqi > 100 AND aqi <= 150) AS sensitive_days, count(*) FILTER (aqi > 150 AND aqi <= 200) AS unhealthy_days,
  count(*) FILTER (aqi > 200 AND aqi <= 300) AS very_unhealthy_days, count(*) FILTER (aqi > 300) AS hazardous_days,
  count(*) FILTER (no2 = aqi) AS no2_days, count(*) FILTER (o3 = aqi) AS o3_days,
  count(*) FILTER (so2 = aqi) AS so2_days, count(*) FILTER (co = aqi) AS co_days,
  max(aqi) AS max_aqi, median(aqi)::DOUBLE AS median_aqi
FROM a WHERE aqi IS NOT NULL GROUP BY ALL

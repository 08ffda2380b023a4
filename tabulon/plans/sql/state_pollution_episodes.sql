WITH d AS (
  SELECT state, CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS day, max(greatest(no2_aqi, o3_aqi, so2_aqi, co_aqi)) AS aqi
  FROM air_quality WHERE state IS NOT NULL AND try_strptime(date, '%Y-%m-%d') IS NOT NULL GROUP BY ALL),
h AS (SELECT *, lag(day) OVER (PARTITION BY state ORDER BY day) AS before FROM d WHERE aqi > 100),
e AS (SELECT *, sum(CASE WHEN before = day - 1 THEN 0 ELSE 1 END) OVER (PARTITION BY state ORDER BY day) AS episode FROM h)
SELECT state, min(day) AS start_date, max(day) AS end_date, count(*) AS num_days, max(aqi) AS peak_aqi, first(day ORDER BY aqi DESC, day) AS peak_date
FROM e GROUP BY state, episode

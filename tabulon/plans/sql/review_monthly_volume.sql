WITH m AS (
  SELECT CAST(date_trunc('month', try_strptime(date, '%Y-%m-%d %H:%M:%S')) AS DATE) AS month, stars FROM reviews
  WHERE try_strptime(date, '%Y-%m-%d %H:%M:%S') IS NOT NULL),
pm AS (SELECT month, count(*) AS n, avg(stars) AS s FROM m GROUP BY month),
g AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM pm)
SELECT g.month, coalesce(pm.n, 0)::BIGINT AS num_reviews, pm.s::DOUBLE AS avg_stars FROM g LEFT JOIN pm ON g.month = pm.month

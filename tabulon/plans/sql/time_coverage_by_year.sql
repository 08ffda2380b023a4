WITH t AS (
  SELECT 'air_quality' AS source, date AS time FROM air_quality UNION ALL SELECT 'tips', date FROM tips
  UNION ALL SELECT 'reviews', date FROM reviews UNION ALL SELECT 'reviewers', member_since FROM reviewers),
p AS (SELECT source, CASE WHEN regexp_full_match(time, '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2})?') THEN TRY_CAST(time AS TIMESTAMP) END AS time FROM t),
y AS (SELECT source, year(time)::INTEGER AS year, count(*) AS n, min(time) AS first_time, max(time) AS last_time FROM p GROUP BY ALL),
g AS (SELECT source, unnest(range(min(year)::BIGINT, max(year)::BIGINT + 1))::INTEGER AS year FROM y GROUP BY source)
SELECT source, year, coalesce(n, 0)::BIGINT AS num_rows, first_time, last_time FROM y FULL JOIN g USING (source, year)

WITH ts AS (SELECT try_strptime(p, '%Y-%m-%d %H:%M:%S') AS t FROM (SELECT unnest(list_filter(list_transform(string_split(date, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '')) AS p FROM checkins WHERE date IS NOT NULL) WHERE try_strptime(p, '%Y-%m-%d %H:%M:%S') IS NOT NULL),
y AS (SELECT year(t) AS year, count(*) AS n FROM ts GROUP BY year(t)),
g AS (SELECT unnest(range(min(year), max(year) + 1)) AS year FROM y)
SELECT g.year::INTEGER AS year, coalesce(y.n, 0)::BIGINT AS num_checkins FROM g LEFT JOIN y ON g.year = y.year

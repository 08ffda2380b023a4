WITH ts AS (SELECT try_strptime(p, '%Y-%m-%d %H:%M:%S') AS t FROM (SELECT unnest(list_filter(list_transform(string_split(date, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '')) AS p FROM checkins WHERE date IS NOT NULL) WHERE try_strptime(p, '%Y-%m-%d %H:%M:%S') IS NOT NULL),
c AS (SELECT isodow(t) AS weekday, hour(t) AS hour, count(*) AS n FROM ts GROUP BY isodow(t), hour(t)),
g AS (SELECT d AS weekday, h AS hour FROM range(1, 8) AS r1(d) CROSS JOIN range(0, 24) AS r2(h))
SELECT g.weekday::INTEGER AS weekday, g.hour::INTEGER AS hour, coalesce(c.n, 0)::BIGINT AS num_checkins FROM g LEFT JOIN c ON g.weekday = c.weekday AND g.hour = c.hour

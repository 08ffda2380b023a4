WITH e AS (SELECT user_id AS a, unnest(list_transform(string_split(friends, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g'))) AS b FROM reviewers WHERE friends IS NOT NULL),
m AS (SELECT DISTINCT user_id FROM reviewers),
k AS (SELECT a, b FROM e JOIN m ON m.user_id = b WHERE a <> b),
l AS (SELECT a, b FROM k UNION SELECT b, a FROM k),
n AS (SELECT a, count(*) AS n FROM l GROUP BY a),
t AS (SELECT x.a, count(*) AS n FROM l AS x JOIN l AS y ON x.a = y.a AND x.b < y.b JOIN l AS z ON z.a = x.b AND z.b = y.b GROUP BY x.a)
SELECT m.user_id, coalesce(n.n, 0)::BIGINT AS num_friends, coalesce(t.n, 0)::BIGINT AS num_triangles,
  CASE WHEN n.n > 1 THEN coalesce(t.n, 0)::DOUBLE / (n.n * (n.n - 1) / 2) END AS clustering
FROM m LEFT JOIN n ON n.a = m.user_id LEFT JOIN t ON t.a = m.user_id

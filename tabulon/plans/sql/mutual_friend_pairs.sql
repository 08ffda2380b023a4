WITH clean AS (SELECT user_id, unnest(list_filter(list_transform(string_split(friends, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '' AND x <> 'None')) AS friend, average_stars AS user_stars FROM reviewers WHERE friends IS NOT NULL),
e AS (SELECT DISTINCT user_id AS a, friend AS b FROM clean WHERE user_id <> friend)
SELECT e.a AS user_a, e.b AS user_b FROM e JOIN e AS e2 ON e.a = e2.b AND e.b = e2.a WHERE e.a < e.b

WITH clean AS (SELECT user_id, unnest(list_filter(list_transform(string_split(friends, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '' AND x <> 'None')) AS friend, average_stars AS user_stars FROM reviewers WHERE friends IS NOT NULL),
d AS (SELECT DISTINCT clean.user_id AS u, clean.friend AS v FROM clean JOIN (SELECT DISTINCT user_id FROM reviewers) AS m ON clean.friend = m.user_id WHERE clean.user_id <> clean.friend),
fof AS (SELECT DISTINCT d1.u, d2.v AS w FROM d AS d1 JOIN d AS d2 ON d1.v = d2.u WHERE d2.v <> d1.u AND NOT EXISTS (SELECT 1 FROM d AS d3 WHERE d3.u = d1.u AND d3.v = d2.v)),
nf AS (SELECT u, count(*) AS n FROM d GROUP BY u),
nff AS (SELECT u, count(*) AS n FROM fof GROUP BY u)
SELECT nf.u AS user_id, nf.n::BIGINT AS num_friends, coalesce(nff.n, 0)::BIGINT AS num_friends_of_friends FROM nf LEFT JOIN nff ON nf.u = nff.u

WITH raw AS (SELECT user_id, unnest(string_split(friends, ',')) AS friend, average_stars FROM reviewers WHERE friends IS NOT NULL),
fm AS (SELECT friend, avg(average_stars) AS fa FROM raw GROUP BY friend),
lm AS (SELECT raw.user_id, raw.friend, raw.average_stars, fm.fa::DOUBLE AS friend_average_stars FROM raw JOIN fm ON raw.friend = fm.friend),
p AS (SELECT average_stars AS x, friend_average_stars AS y FROM lm)
SELECT (CASE WHEN count(x + y) >= 2 AND var_pop(CASE WHEN y IS NOT NULL THEN x END) > 0 AND var_pop(CASE WHEN x IS NOT NULL THEN y END) > 0 THEN corr(x, y) END)::DOUBLE AS r FROM p

WITH raw AS (SELECT user_id, unnest(string_split(friends, ',')) AS friend, average_stars FROM reviewers WHERE friends IS NOT NULL),
fm AS (SELECT friend, avg(average_stars) AS fa FROM raw GROUP BY friend),
lm AS (SELECT raw.user_id, raw.friend, raw.average_stars, fm.fa::DOUBLE AS friend_average_stars FROM raw JOIN fm ON raw.friend = fm.friend)
SELECT * FROM lm

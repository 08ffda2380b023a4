WITH raw AS (SELECT user_id, unnest(string_split(friends, ',')) AS friend, average_stars FROM reviewers WHERE friends IS NOT NULL)
SELECT user_id, friend FROM raw

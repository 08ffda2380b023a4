WITH clean AS (SELECT user_id, unnest(list_filter(list_transform(string_split(friends, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '' AND x <> 'None')) AS friend, average_stars AS user_stars FROM reviewers WHERE friends IS NOT NULL)
SELECT user_id, friend FROM clean

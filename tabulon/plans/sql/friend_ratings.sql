WITH clean AS (SELECT user_id, unnest(list_filter(list_transform(string_split(friends, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '' AND x <> 'None')) AS friend, average_stars AS user_stars FROM reviewers WHERE friends IS NOT NULL),
fr AS (SELECT clean.user_id, clean.friend, clean.user_stars, m.average_stars AS friend_stars FROM clean JOIN reviewers AS m ON clean.friend = m.user_id WHERE m.average_stars IS NOT NULL)
SELECT * FROM fr

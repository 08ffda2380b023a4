WITH clean AS (SELECT user_id, unnest(list_filter(list_transform(string_split(friends, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '' AND x <> 'None')) AS friend, average_stars AS user_stars FROM reviewers WHERE friends IS NOT NULL),
fr AS (SELECT clean.user_id, clean.friend, clean.user_stars, m.average_stars AS friend_stars FROM clean JOIN reviewers AS m ON clean.friend = m.user_id WHERE m.average_stars IS NOT NULL),
ufm AS (SELECT user_id, max(user_stars) AS user_stars, avg(friend_stars)::DOUBLE AS friend_stars FROM fr GROUP BY user_id)
SELECT (CASE WHEN count(user_stars + friend_stars) >= 2 AND var_pop(CASE WHEN friend_stars IS NOT NULL THEN user_stars END) > 0 AND var_pop(CASE WHEN user_stars IS NOT NULL THEN friend_stars END) > 0 THEN corr(user_stars, friend_stars) END)::DOUBLE AS r FROM ufm

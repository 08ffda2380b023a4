WITH r AS (SELECT *, try_strptime(date, '%Y-%m-%d %H:%M:%S') AS time FROM reviews),
f AS (SELECT DISTINCT user_id, friend FROM (
    SELECT user_id, regexp_replace(unnest(string_split(friends, ',')), '^\s+|\s+$', '', 'g') AS friend FROM reviewers)
  WHERE friend NOT IN ('', 'None') AND friend <> user_id)
SELECT a.review_id, a.user_id, a.business_id, a.stars, count(DISTINCT b.user_id) AS num_friends, avg(b.stars) AS friend_stars, min(b.time) AS first_friend_time
FROM r a JOIN f USING (user_id) JOIN r b ON b.user_id = f.friend AND b.business_id = a.business_id AND b.time < a.time
GROUP BY a.review_id, a.user_id, a.business_id, a.stars

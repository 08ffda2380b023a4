WITH r AS (SELECT review_id, user_id, business_id, try_strptime(date, '%Y-%m-%d %H:%M:%S') AS review_time FROM reviews),
t AS (SELECT user_id, try_strptime(date, '%Y-%m-%d %H:%M:%S') AS tip_time, min(business_id) AS tip_business_id FROM tips WHERE tip_time IS NOT NULL GROUP BY ALL)
SELECT r.review_id, r.user_id, r.business_id, r.review_time, t.tip_business_id, t.tip_time, date_diff('second', t.tip_time, r.review_time) AS seconds_before
FROM r ASOF LEFT JOIN t ON r.user_id = t.user_id AND r.review_time > t.tip_time

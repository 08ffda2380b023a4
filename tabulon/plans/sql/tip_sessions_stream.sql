WITH t AS (SELECT DISTINCT user_id, business_id, try_strptime(date, '%Y-%m-%d %H:%M:%S') AS time, compliment_count FROM tip_arrivals),
g AS (SELECT *, lag(time) OVER (PARTITION BY user_id ORDER BY time) AS before FROM t WHERE time IS NOT NULL AND user_id IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN time - before <= INTERVAL 24 HOURS THEN 0 ELSE 1 END) OVER (PARTITION BY user_id ORDER BY time) AS session FROM g)
SELECT user_id, min(time) AS session_start, max(time) AS session_end, count(*) AS num_tips, count(DISTINCT business_id) AS num_businesses
FROM s GROUP BY user_id, session

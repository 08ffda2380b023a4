WITH cc AS (SELECT business_id, sum(len(string_split(date, ',')))::BIGINT AS num_checkin FROM checkins WHERE date IS NOT NULL GROUP BY business_id),
ra AS (SELECT business_id, count(*) AS num_reviews, avg(stars) AS avg_review_stars FROM reviews GROUP BY business_id),
ta AS (SELECT business_id, count(*) AS num_tips, count(DISTINCT user_id) AS num_tippers FROM tips GROUP BY business_id),
bs AS (SELECT DISTINCT business_id, state FROM businesses),
nb AS (SELECT state, count(*) AS num_businesses FROM businesses GROUP BY state),
act AS (SELECT bs.state, sum(coalesce(ra.num_reviews, 0)) AS num_reviews, sum(coalesce(ta.num_tips, 0)) AS num_tips, sum(coalesce(cc.num_checkin, 0)) AS num_checkins FROM bs LEFT JOIN ra ON bs.business_id = ra.business_id LEFT JOIN ta ON bs.business_id = ta.business_id LEFT JOIN cc ON bs.business_id = cc.business_id GROUP BY bs.state)
SELECT nb.state, nb.num_businesses::BIGINT AS num_businesses, coalesce(act.num_reviews, 0)::BIGINT AS num_reviews, coalesce(act.num_tips, 0)::BIGINT AS num_tips, coalesce(act.num_checkins, 0)::BIGINT AS num_checkins FROM nb LEFT JOIN act ON nb.state IS NOT DISTINCT FROM act.state

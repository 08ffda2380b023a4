WITH cc AS (SELECT business_id, sum(len(string_split(date, ',')))::BIGINT AS num_checkin FROM checkins WHERE date IS NOT NULL GROUP BY business_id),
ra AS (SELECT business_id, count(*) AS num_reviews, avg(stars) AS avg_review_stars FROM reviews GROUP BY business_id),
ta AS (SELECT business_id, count(*) AS num_tips, count(DISTINCT user_id) AS num_tippers FROM tips GROUP BY business_id)
SELECT b.business_id, b.state, b.stars, coalesce(ra.num_reviews, 0)::BIGINT AS num_reviews, ra.avg_review_stars::DOUBLE AS avg_review_stars, coalesce(ta.num_tips, 0)::BIGINT AS num_tips, coalesce(ta.num_tippers, 0)::BIGINT AS num_tippers, coalesce(cc.num_checkin, 0)::BIGINT AS num_checkin FROM businesses AS b LEFT JOIN ra ON b.business_id = ra.business_id LEFT JOIN ta ON b.business_id = ta.business_id LEFT JOIN cc ON b.business_id = cc.business_id

WITH cc AS (SELECT business_id, sum(len(string_split(date, ',')))::BIGINT AS num_checkin FROM checkins WHERE date IS NOT NULL GROUP BY business_id)
SELECT cc.business_id, b.state, cc.num_checkin, ntile(10) OVER (PARTITION BY b.state ORDER BY cc.num_checkin, cc.business_id)::INTEGER AS bucket_number FROM cc JOIN businesses AS b ON cc.business_id = b.business_id

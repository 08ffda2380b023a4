WITH cc AS (SELECT business_id, sum(len(string_split(date, ',')))::BIGINT AS num_checkin FROM checkins WHERE date IS NOT NULL GROUP BY business_id)
SELECT business_id, num_checkin, ntile(10) OVER (ORDER BY num_checkin, business_id)::INTEGER AS bucket_number FROM cc

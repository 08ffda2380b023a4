SELECT *, try_strptime(date, '%Y-%m-%d %H:%M:%S') AS review_time FROM reviews WHERE review_id IS NOT NULL AND user_id IS NOT NULL AND business_id IS NOT NULL AND stars IN (1.0, 2.0, 3.0, 4.0, 5.0) AND try_strptime(date, '%Y-%m-%d %H:%M:%S') IS NOT NULL AND (useful IS NULL OR useful >= 0) AND (funny IS NULL OR funny >= 0) AND (cool IS NULL OR cool >= 0)

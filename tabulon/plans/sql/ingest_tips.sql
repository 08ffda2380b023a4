SELECT *, try_strptime(date, '%Y-%m-%d %H:%M:%S') AS tip_time FROM tips WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND try_strptime(date, '%Y-%m-%d %H:%M:%S') IS NOT NULL AND compliment_count >= 0

SELECT user_id, count(DISTINCT business_id)::BIGINT AS num_businesses FROM tips GROUP BY user_id

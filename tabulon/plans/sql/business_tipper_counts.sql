SELECT business_id, count(DISTINCT user_id)::BIGINT AS num_user_tipped FROM tips GROUP BY business_id

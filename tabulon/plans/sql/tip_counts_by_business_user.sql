SELECT business_id, user_id, count(*)::BIGINT AS num_user_tipped FROM tips GROUP BY business_id, user_id

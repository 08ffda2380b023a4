SELECT business_id, count(*)::BIGINT AS num_tips, count(DISTINCT user_id)::BIGINT AS num_user_tipped FROM tips GROUP BY business_id

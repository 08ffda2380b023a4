SELECT b.state, count(*)::BIGINT AS num_reviews, avg(r.stars)::DOUBLE AS avg_stars, stddev_samp(r.stars)::DOUBLE AS stddev_stars FROM reviews AS r JOIN businesses AS b ON r.business_id = b.business_id GROUP BY b.state

SELECT count(DISTINCT state)::BIGINT AS num_states, count(DISTINCT county)::BIGINT AS num_counties, count(DISTINCT city)::BIGINT AS num_cities FROM air_quality

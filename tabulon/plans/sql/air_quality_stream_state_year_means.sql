SELECT state, year, count(*)::BIGINT AS n, avg(no2_aqi)::DOUBLE AS no2_aqi_mean, avg(o3_aqi)::DOUBLE AS o3_aqi_mean, avg(so2_aqi)::DOUBLE AS so2_aqi_mean, avg(co_aqi)::DOUBLE AS co_aqi_mean FROM air_quality WHERE state IS NOT NULL AND year IS NOT NULL GROUP BY state, year

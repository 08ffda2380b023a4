SELECT quantile_cont(no2_aqi, 0.99)::DOUBLE AS no2_aqi_q99, quantile_cont(o3_aqi, 0.99)::DOUBLE AS o3_aqi_q99, quantile_cont(so2_aqi, 0.99)::DOUBLE AS so2_aqi_q99, quantile_cont(co_aqi, 0.99)::DOUBLE AS co_aqi_q99 FROM air_quality

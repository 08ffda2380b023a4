SELECT row_number() OVER (ORDER BY date ASC NULLS FIRST, address ASC NULLS FIRST, state ASC NULLS FIRST, county ASC NULLS FIRST, city ASC NULLS FIRST, no2_aqi ASC NULLS FIRST, o3_aqi ASC NULLS FIRST, so2_aqi ASC NULLS FIRST, co_aqi ASC NULLS FIRST)::INTEGER AS position, date, address, state, county, city, no2_aqi, o3_aqi, so2_aqi, co_aqi FROM air_quality ORDER BY date ASC NULLS FIRST, address ASC NULLS FIRST, state ASC NULLS FIRST, county ASC NULLS FIRST, city ASC NULLS FIRST, no2_aqi ASC NULLS FIRST, o3_aqi ASC NULLS FIRST, so2_aqi ASC NULLS FIRST, co_aqi ASC NULLS FIRST LIMIT 5

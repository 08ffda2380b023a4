SELECT upper(regexp_replace(state, '^\s+|\s+$', '', 'g')) AS state_code,
       count(*)::BIGINT AS num_businesses,
       count(DISTINCT state)::BIGINT AS num_spellings,
       avg(stars)::DOUBLE AS avg_stars,
       stddev_samp(stars)::DOUBLE AS stddev_stars
FROM businesses
GROUP BY upper(regexp_replace(state, '^\s+|\s+$', '', 'g'))

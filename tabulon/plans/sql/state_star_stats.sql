SELECT state, avg(stars)::DOUBLE AS avg_stars, stddev_samp(stars)::DOUBLE AS stddev_stars FROM businesses GROUP BY state

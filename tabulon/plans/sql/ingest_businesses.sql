SELECT * FROM businesses WHERE business_id IS NOT NULL AND (stars IS NULL OR stars IN (1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)) AND (is_open IS NULL OR is_open IN (0, 1)) AND (review_count IS NULL OR review_count >= 0)

SELECT * FROM reviewers WHERE user_id IS NOT NULL AND (average_stars IS NULL OR average_stars BETWEEN 1.0 AND 5.0) AND (review_count IS NULL OR review_count >= 0) AND (useful IS NULL OR useful >= 0) AND (fans IS NULL OR fans >= 0)

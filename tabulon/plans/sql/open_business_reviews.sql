SELECT r.* FROM reviews AS r WHERE NOT EXISTS (SELECT 1 FROM businesses AS b WHERE b.is_open = 0 AND b.business_id = r.business_id)

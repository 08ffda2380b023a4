WITH c AS (
  SELECT business_id, stars, review_count,
         unnest(list_distinct(list_filter(list_transform(string_split(categories, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> ''))) AS category
  FROM businesses WHERE categories IS NOT NULL)
SELECT category, count(*)::BIGINT AS num_businesses, avg(stars)::DOUBLE AS avg_stars, sum(review_count)::BIGINT AS total_review_count
FROM c GROUP BY category

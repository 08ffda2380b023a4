WITH uses AS (
  SELECT 'business' AS kind, business_id AS id, 1 AS r, 0 AS t, 0 AS c, 0 AS f FROM reviews
  UNION ALL SELECT 'business', business_id, 0, 1, 0, 0 FROM tips
  UNION ALL SELECT 'business', business_id, 0, 0, 1, 0 FROM checkins
  UNION ALL SELECT 'member', user_id, 1, 0, 0, 0 FROM reviews
  UNION ALL SELECT 'member', user_id, 0, 1, 0, 0 FROM tips
  UNION ALL SELECT 'member', trim(unnest(string_split(friends, ','))), 0, 0, 0, 1 FROM reviewers WHERE friends IS NOT NULL)
SELECT kind, id, sum(r)::BIGINT AS num_reviews, sum(t)::BIGINT AS num_tips, sum(c)::BIGINT AS num_checkin_rows, sum(f)::BIGINT AS num_friend_entries
FROM uses
WHERE id IS NOT NULL AND NOT (kind = 'member' AND f = 1 AND id IN ('', 'None'))
  AND NOT (kind = 'business' AND id IN (SELECT business_id FROM businesses WHERE business_id IS NOT NULL))
  AND NOT (kind = 'member' AND id IN (SELECT user_id FROM reviewers WHERE user_id IS NOT NULL))
GROUP BY kind, id

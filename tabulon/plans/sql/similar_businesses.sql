WITH r AS (SELECT DISTINCT business_id, user_id FROM reviews WHERE business_id IS NOT NULL AND user_id IS NOT NULL),
n AS (SELECT business_id, count(*) AS n FROM r GROUP BY business_id),
p AS (SELECT a.business_id, b.business_id AS similar_business_id, count(*)::BIGINT AS num_shared FROM r AS a JOIN r AS b ON a.user_id = b.user_id AND a.business_id <> b.business_id GROUP BY ALL),
s AS (SELECT p.*, num_shared::DOUBLE / (x.n + y.n - num_shared) AS similarity FROM p JOIN n AS x ON x.business_id = p.business_id JOIN n AS y ON y.business_id = similar_business_id),
k AS (SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY similarity DESC, num_shared DESC, similar_business_id)::INT AS rank FROM s)
SELECT business_id, rank, similar_business_id, num_shared, similarity FROM k WHERE rank <= 10

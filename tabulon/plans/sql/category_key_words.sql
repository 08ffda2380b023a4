WITH w AS (SELECT review_id, business_id, unnest(list_distinct(regexp_extract_all(lower(text), '\p{L}+'))) AS word FROM reviews),
c AS (SELECT DISTINCT business_id, category FROM (
    SELECT business_id, regexp_replace(unnest(string_split(categories, ',')), '^\s+|\s+$', '', 'g') AS category FROM businesses) WHERE category <> ''),
s AS (SELECT category, count(*) AS n1 FROM reviews JOIN c USING (business_id) GROUP BY ALL),
a AS (SELECT category, word, count(*) AS a FROM w JOIN c USING (business_id) GROUP BY ALL),
t AS (SELECT word, count(*) AS t FROM w GROUP BY ALL),
e AS (SELECT *, t - a AS b, t * n1 / (SELECT count(*) FROM reviews) AS e FROM a JOIN t USING (word) JOIN s USING (category)),
g AS (SELECT category, word, a, 2 * (a * ln(a / e) + CASE WHEN b = 0 THEN 0 ELSE b * ln(b / (t - e)) END) AS score FROM e WHERE a > e),
r AS (SELECT category, CAST(row_number() OVER (PARTITION BY category ORDER BY score DESC, word) AS INT) AS rank, word, a AS num_reviews, score FROM g)
SELECT * FROM r WHERE rank <= 20

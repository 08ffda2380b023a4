WITH tk AS (SELECT list_filter(regexp_split_to_array(lower(text), '\s+'), lambda x: x <> '') AS toks FROM reviews),
g AS (SELECT unnest(CASE WHEN toks IS NULL OR len(toks) < 5 THEN []::VARCHAR[] ELSE list_transform(range(1, len(toks) - 3), lambda i: array_to_string(toks[i:i + 4], ' ')) END) AS ngram FROM tk),
c AS (SELECT ngram, count(*) AS n FROM g GROUP BY ngram)
SELECT row_number() OVER (ORDER BY n DESC, ngram ASC)::INTEGER AS rank, ngram, n::BIGINT AS num_occurrences FROM c ORDER BY n DESC, ngram ASC LIMIT 100

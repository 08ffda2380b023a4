WITH tk AS (SELECT review_id, string_split(text, ',') AS toks FROM reviews)
SELECT review_id, CASE WHEN toks IS NULL OR len(toks) < 5 THEN []::VARCHAR[] ELSE list_transform(range(1, len(toks) - 3), lambda i: array_to_string(toks[i:i + 4], ' ')) END AS ngrams FROM tk

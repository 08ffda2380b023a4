WITH o AS (SELECT business_id, latitude AS lat, longitude AS lon, stars, list_distinct(list_filter(list_transform(string_split(categories, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '')) AS c FROM businesses WHERE is_open = 1),
p AS (SELECT a.business_id, b.business_id AS other, coalesce(b.stars > a.stars, false) AS better,
  2 * 6371 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2) + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS km
  FROM o AS a JOIN o AS b ON a.business_id <> b.business_id AND abs(a.lat - b.lat) < 0.01 AND list_has_any(a.c, b.c)),
n AS (SELECT business_id, count(*) AS n, count_if(better) AS better, min((km, other)) AS nearest FROM p WHERE km <= 1 GROUP BY business_id)
SELECT o.business_id, coalesce(n.n, 0)::BIGINT AS num_competitors, coalesce(n.better, 0)::BIGINT AS num_better_rated, nearest[2] AS nearest_business_id, nearest[1] AS nearest_km
FROM o LEFT JOIN n ON n.business_id = o.business_id

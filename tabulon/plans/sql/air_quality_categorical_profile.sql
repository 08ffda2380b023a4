SELECT 'date' AS column_name, (SELECT count(date) FROM air_quality)::BIGINT AS "count",
  (SELECT count(DISTINCT date) FROM air_quality)::BIGINT AS "unique",
  (SELECT date FROM air_quality WHERE date IS NOT NULL GROUP BY date ORDER BY count(*) DESC, date ASC LIMIT 1) AS top,
  (SELECT count(*) FROM air_quality WHERE date IS NOT NULL GROUP BY date ORDER BY count(*) DESC, date ASC LIMIT 1)::BIGINT AS freq
UNION ALL
SELECT 'address' AS column_name, (SELECT count(address) FROM air_quality)::BIGINT AS "count",
  (SELECT count(DISTINCT address) FROM air_quality)::BIGINT AS "unique",
  (SELECT address FROM air_quality WHERE address IS NOT NULL GROUP BY address ORDER BY count(*) DESC, address ASC LIMIT 1) AS top,
  (SELECT count(*) FROM air_quality WHERE address IS NOT NULL GROUP BY address ORDER BY count(*) DESC, address ASC LIMIT 1)::BIGINT AS freq
UNION ALL
SELECT 'state' AS column_name, (SELECT count(state) FROM air_quality)::BIGINT AS "count",
  (SELECT count(DISTINCT state) FROM air_quality)::BIGINT AS "unique",
  (SELECT state FROM air_quality WHERE state IS NOT NULL GROUP BY state ORDER BY count(*) DESC, state ASC LIMIT 1) AS top,
  (SELECT count(*) FROM air_quality WHERE state IS NOT NULL GROUP BY state ORDER BY count(*) DESC, state ASC LIMIT 1)::BIGINT AS freq
UNION ALL
SELECT 'county' AS column_name, (SELECT count(county) FROM air_quality)::BIGINT AS "count",
  (SELECT count(DISTINCT county) FROM air_quality)::BIGINT AS "unique",
  (SELECT county FROM air_quality WHERE county IS NOT NULL GROUP BY county ORDER BY count(*) DESC, county ASC LIMIT 1) AS top,
  (SELECT count(*) FROM air_quality WHERE county IS NOT NULL GROUP BY county ORDER BY count(*) DESC, county ASC LIMIT 1)::BIGINT AS freq
UNION ALL
SELECT 'city' AS column_name, (SELECT count(city) FROM air_quality)::BIGINT AS "count",
  (SELECT count(DISTINCT city) FROM air_quality)::BIGINT AS "unique",
  (SELECT city FROM air_quality WHERE city IS NOT NULL GROUP BY city ORDER BY count(*) DESC, city ASC LIMIT 1) AS top,
  (SELECT count(*) FROM air_quality WHERE city IS NOT NULL GROUP BY city ORDER BY count(*) DESC, city ASC LIMIT 1)::BIGINT AS freq

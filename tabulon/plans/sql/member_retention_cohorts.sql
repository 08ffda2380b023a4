WITH m AS (
  SELECT DISTINCT user_id, year(try_strptime(member_since, '%Y-%m-%d %H:%M:%S'))::INTEGER AS cohort_year
  FROM reviewers WHERE try_strptime(member_since, '%Y-%m-%d %H:%M:%S') IS NOT NULL),
w AS (SELECT user_id, date FROM reviews UNION ALL SELECT user_id, date FROM tips),
a AS (SELECT DISTINCT user_id, year(try_strptime(date, '%Y-%m-%d %H:%M:%S'))::INTEGER AS year FROM w),
g AS (SELECT cohort_year, unnest(range(cohort_year::BIGINT, (SELECT max(year) FROM a)::BIGINT + 1))::INTEGER AS year, num_members
      FROM (SELECT cohort_year, count(*) AS num_members FROM m GROUP BY ALL))
SELECT g.cohort_year, g.year, g.num_members, count(a.user_id) AS num_active, count(a.user_id) / g.num_members AS retention
FROM g JOIN m USING (cohort_year) LEFT JOIN a ON a.user_id = m.user_id AND a.year = g.year GROUP BY g.cohort_year, g.year, g.num_members

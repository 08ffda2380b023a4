WITH cc AS (SELECT business_id, sum(len(string_split(date, ',')))::BIGINT AS num_checkin FROM checkins WHERE date IS NOT NULL GROUP BY business_id),
p AS (SELECT quantile_cont(num_checkin, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS v FROM cc)
SELECT v[1]::DOUBLE AS p10, v[2]::DOUBLE AS p20, v[3]::DOUBLE AS p30, v[4]::DOUBLE AS p40, v[5]::DOUBLE AS p50, v[6]::DOUBLE AS p60, v[7]::DOUBLE AS p70, v[8]::DOUBLE AS p80, v[9]::DOUBLE AS p90 FROM p

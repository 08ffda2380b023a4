WITH seen AS (
  SELECT arrival_no, batch_no, user_id, business_id, try_strptime(date, '%Y-%m-%d %H:%M:%S') AS tip_time,
         max(try_strptime(date, '%Y-%m-%d %H:%M:%S')) OVER (ORDER BY arrival_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_seen
  FROM tip_arrivals)
SELECT *, date_diff('second', tip_time, latest_seen) AS seconds_late FROM seen WHERE tip_time < latest_seen

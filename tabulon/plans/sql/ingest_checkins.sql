WITH p AS (SELECT business_id, date, list_filter(list_transform(string_split(date, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '') AS pieces FROM checkins)
SELECT business_id, date, list_transform(pieces, lambda x: strptime(x, '%Y-%m-%d %H:%M:%S')) AS checkin_times FROM p WHERE business_id IS NOT NULL AND (pieces IS NULL OR list_bool_and(list_transform(pieces, lambda x: try_strptime(x, '%Y-%m-%d %H:%M:%S') IS NOT NULL)) OR len(pieces) = 0)

SELECT business_id, list_sort(list_filter(list_transform(string_split(date, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '')) AS times FROM checkins WHERE date IS NOT NULL

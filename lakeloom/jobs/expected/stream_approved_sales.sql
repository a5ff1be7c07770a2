SELECT * EXCLUDE (landed_at)
FROM @approved_sales
WHERE regexp_full_match(anomesdia, '\d{8}') AND year(try_strptime(anomesdia, '%Y%m%d')) >= 1

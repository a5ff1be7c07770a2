SELECT * EXCLUDE (complete_at)
FROM @view_rows
WHERE anomesdia >= '20240225' OR complete_at < TIMESTAMP '2024-02-27'

SELECT * EXCLUDE (complete_at) FROM @view_rows

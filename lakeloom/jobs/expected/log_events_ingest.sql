SELECT * EXCLUDE (written_at, is_error) FROM @events

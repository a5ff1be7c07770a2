SELECT * FROM @schedule

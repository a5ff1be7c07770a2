SELECT * FROM @checks

SELECT * FROM @backfills

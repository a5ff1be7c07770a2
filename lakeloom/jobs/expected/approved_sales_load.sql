SELECT * EXCLUDE (landed_at) FROM @approved_sales SEMI JOIN @days USING (anomesdia)

-- uses: watchlist
-- swaps: log_date = edit_date
SELECT * FROM watchlist

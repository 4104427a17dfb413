-- uses: watchlist
-- swaps: log_date = edit_date, season_log = apply_series_edits
SELECT * FROM watchlist

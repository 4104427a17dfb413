-- uses: watchlist
-- swaps: typed_titles = merged_titles
SELECT * FROM watchlist

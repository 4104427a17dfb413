-- uses: watchlist, later_watchlist
SELECT
    o.entry_id, o.imdb_id, o.viewer_id,
    o.watch_date AS old_watch_date, n.watch_date AS new_watch_date,
    o.release_year AS old_release_year, n.release_year AS new_release_year
FROM watchlist o JOIN later_watchlist n USING (type, entry_id, imdb_id)
WHERE o.watch_date IS DISTINCT FROM n.watch_date OR o.release_year IS DISTINCT FROM n.release_year

-- uses: watchlist, retitled_watchlist
SELECT
    o.type, o.entry_id, o.imdb_id, o.viewer_id,
    o.name AS old_name, n.name AS new_name,
    o.release_year AS old_release_year, n.release_year AS new_release_year,
    o.runtime AS old_runtime, n.runtime AS new_runtime,
    o.genres AS old_genres, n.genres AS new_genres
FROM watchlist o JOIN retitled_watchlist n USING (type, entry_id, imdb_id)
WHERE o.name IS DISTINCT FROM n.name
    OR o.release_year IS DISTINCT FROM n.release_year
    OR o.runtime IS DISTINCT FROM n.runtime
    OR o.genres IS DISTINCT FROM n.genres

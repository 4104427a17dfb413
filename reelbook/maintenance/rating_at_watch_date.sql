-- uses: clean_films, usable_snapshots, typed_ratings
SELECT
    f.entry_id, f.imdb_title_id, f.watch_date, s.dump_date,
    s.imdb_rating AS rating_then, r.imdb_rating AS rating_now
FROM clean_films f
LEFT JOIN usable_snapshots s ON s.imdb_id = f.imdb_title_id AND s.dump_date <= f.watch_date
LEFT JOIN typed_ratings r ON r.imdb_id = f.imdb_title_id
QUALIFY row_number() OVER (PARTITION BY f.entry_id ORDER BY s.dump_date DESC) = 1

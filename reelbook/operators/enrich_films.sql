-- uses: clean_films, typed_titles, typed_ratings
SELECT
    f.type, f.watch_date, t.imdb_name AS name, f.my_rating, f.cinema_flag, f.first_watch_flag,
    t.title_start_year AS release_year, t.runtime, t.genres, r.imdb_rating,
    f.imdb_title_id, f.viewer_id, f.entry_id
FROM clean_films f
LEFT JOIN typed_titles t ON t.imdb_title_id = f.imdb_title_id
LEFT JOIN typed_ratings r ON r.imdb_id = f.imdb_title_id

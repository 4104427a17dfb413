-- uses: watchlist, item_credits, typed_names
SELECT
    w.type, c.crew_type, n.crew_name, c.crew_id, w.name, w.my_rating, w.cinema_flag,
    w.first_watch_flag, w.runtime, w.season, w.episode_number, w.imdb_title_id,
    w.imdb_episode_id, w.imdb_title_url, w.imdb_id, w.viewer_id, w.entry_id
FROM watchlist w
JOIN item_credits c ON c.imdb_id = w.imdb_id
LEFT JOIN typed_names n ON n.crew_id = c.crew_id

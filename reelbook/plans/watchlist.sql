-- uses: enrich_films, expand_series
SELECT
    type, watch_date, name, my_rating, cinema_flag, first_watch_flag, release_year, runtime,
    genres, imdb_rating, imdb_title_id, season, episode_number, imdb_episode_id,
    'https://www.imdb.com/title/' || imdb_title_id AS imdb_title_url,
    coalesce(imdb_episode_id, imdb_title_id) AS imdb_id,
    viewer_id, entry_id
FROM (SELECT * FROM enrich_films UNION ALL BY NAME SELECT * FROM expand_series)

-- uses: log_date, season_log
SELECT
    'Series' AS type,
    row_number() OVER (ORDER BY entry_id) AS watched_season_id,
    start_date,
    end_date,
    (coalesce(end_date, (SELECT as_of FROM log_date)) - start_date)::INTEGER AS watch_duration_days,
    nullif(trim(show_name, ' '), '') AS name,
    season,
    latest_episode,
    nullif(trim(imdb, ' '), '') AS imdb_title_id,
    viewer_id,
    entry_id
FROM season_log

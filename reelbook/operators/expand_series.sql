-- uses: log_date, watched_episodes, series_lengths, typed_titles, typed_ratings
WITH facts AS (
    SELECT
        w.*, s.start_date, l.series_length, r.imdb_rating, t.* EXCLUDE (imdb_title_id),
        round_even(
            (w.episode_number::DOUBLE - 1) * s.watch_duration_days
                / nullif(w.season_length::DOUBLE - 1, 0), 0) AS days_in,
        coalesce(t.title_end_year, (SELECT year(as_of) FROM log_date))::DOUBLE
            - t.title_start_year AS years_on_air
    FROM watched_episodes w
    JOIN clean_series s ON s.entry_id = w.entry_id
    LEFT JOIN series_lengths l ON l.imdb_title_id = w.imdb_title_id
    LEFT JOIN typed_titles t ON t.imdb_title_id = w.imdb_title_id
    LEFT JOIN typed_ratings r ON r.imdb_id = w.imdb_episode_id
)
SELECT
    'Series' AS type,
    CASE WHEN days_in BETWEEN DATE '0001-01-01' - start_date AND DATE '9999-12-31' - start_date
        THEN start_date + try_cast(days_in AS INTEGER) END AS watch_date,
    imdb_name AS name,
    CASE WHEN title_start_year = title_end_year OR series_length = 1 THEN title_start_year
        ELSE try_cast(title_start_year + round_even(
            (season::DOUBLE - 1) * years_on_air / nullif(series_length::DOUBLE - 1, 0), 0)
            AS INTEGER)
    END AS release_year,
    CASE WHEN title_type = 'tvMiniSeries' AND imdb_title_id NOT IN ('tt0397150', 'tt300000011')
        THEN try_cast(round_even(runtime::DOUBLE / nullif(season_length, 0), 0) AS INTEGER)
        ELSE runtime
    END AS runtime,
    genres, imdb_rating, season, episode_number, imdb_title_id, imdb_episode_id,
    viewer_id, entry_id
FROM facts

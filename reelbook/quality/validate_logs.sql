-- uses: log_date, all_entries, typed_titles, typed_episodes
WITH e AS (
    SELECT a.*, t.title_type, t.imdb_title_id IS NOT NULL AS known
    FROM all_entries a LEFT JOIN typed_titles t ON t.imdb_title_id = a.imdb_title_id
), films AS (SELECT * FROM e WHERE type = 'Film'),
seasons AS (SELECT * FROM e WHERE type = 'Series')
SELECT type, entry_id, viewer_id, rule_name FROM (
    SELECT *, 'missing_id' AS rule_name FROM e WHERE imdb_title_id IS NULL
    UNION ALL SELECT *, 'unknown_id' FROM e WHERE imdb_title_id IS NOT NULL AND NOT known
    UNION ALL SELECT *, 'missing_date' FROM e WHERE coalesce(watch_date, start_date) IS NULL
    UNION ALL SELECT *, 'future_date' FROM e
        WHERE greatest(watch_date, start_date, end_date) > (SELECT as_of FROM log_date)
    UNION ALL SELECT *, 'rating_range' FROM films WHERE my_rating NOT BETWEEN 1 AND 5
    UNION ALL SELECT *, 'bad_flag' FROM films WHERE cinema_flag IS NULL OR first_watch_flag IS NULL
    UNION ALL SELECT *, 'wrong_type' FROM films
        WHERE title_type IN ('tvSeries', 'tvMiniSeries', 'tvEpisode')
    UNION ALL SELECT *, 'wrong_type' FROM seasons
        WHERE title_type NOT IN ('tvSeries', 'tvMiniSeries')
    UNION ALL SELECT *, 'end_before_start' FROM seasons WHERE end_date < start_date
    UNION ALL SELECT *, 'missing_season' FROM seasons WHERE season IS NULL
    UNION ALL SELECT s.*, 'unknown_season' FROM seasons s
        ANTI JOIN typed_episodes p ON p.imdb_title_id = s.imdb_title_id AND p.imdb_season = s.season
        WHERE known AND season IS NOT NULL
    UNION ALL SELECT *, 'progress_conflict' FROM seasons
        WHERE (end_date IS NULL) = (latest_episode IS NULL)
)

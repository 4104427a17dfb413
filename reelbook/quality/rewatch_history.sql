-- uses: clean_films
SELECT
    entry_id, viewer_id, imdb_title_id, watch_date,
    row_number() OVER history AS viewing_number,
    (watch_date - lag(watch_date) OVER history)::INTEGER AS days_since_previous,
    lag(my_rating) OVER history AS previous_rating,
    coalesce(first_watch_flag AND min(watch_date) OVER history < watch_date, false)
        AS first_watch_conflict
FROM clean_films
WHERE imdb_title_id IS NOT NULL AND watch_date IS NOT NULL
WINDOW history AS (PARTITION BY viewer_id, imdb_title_id ORDER BY watch_date, entry_id)

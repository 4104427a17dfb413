SELECT
    'Film' AS type,
    watch_date,
    nullif(trim(film_name, ' '), '') AS name,
    rating AS my_rating,
    CASE coalesce(trim(cinema, ' '), '')
        WHEN 'Yes' THEN true WHEN '' THEN false END AS cinema_flag,
    CASE coalesce(trim(first_watch, ' '), '')
        WHEN 'Yes' THEN true WHEN '' THEN false END AS first_watch_flag,
    nullif(trim(imdb, ' '), '') AS imdb_title_id,
    viewer_id,
    entry_id
FROM film_log

WITH entries AS (
    SELECT viewer_id, watched_with, true AS is_film, watch_date AS day, rating FROM film_log
    UNION ALL
    SELECT viewer_id, watched_with, false, start_date, NULL FROM series_log
), named AS (
    -- DuckDB lower-cases letter by letter, so a word's final sigma and a dotted I are put in first.
    SELECT *, unnest(list_distinct([
        lower(replace(regexp_replace(trim(piece, ' '), '(\pL)Σ(\PL|$)', '\1ς\2', 'g'),
            'İ', 'i' || chr(775)))
        FOR piece IN regexp_split_to_array(watched_with, '[,&]')
    ])) AS companion
    FROM entries
)
SELECT
    viewer_id,
    companion,
    count(*) FILTER (is_film) AS film_entries,
    count(*) FILTER (NOT is_film) AS season_entries,
    avg(rating) FILTER (rating BETWEEN 1 AND 5) AS mean_rating,
    max(day) AS last_date
FROM named WHERE companion <> ''
GROUP BY ALL

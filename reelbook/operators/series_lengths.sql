-- uses: clean_series, typed_episodes
SELECT
    imdb_title_id,
    CASE WHEN bool_and(imdb_season IS NOT NULL) THEN max(imdb_season) END AS series_length
FROM typed_episodes
WHERE imdb_title_id IN (SELECT imdb_title_id FROM clean_series)
GROUP BY imdb_title_id

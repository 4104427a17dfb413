SELECT
    tconst AS imdb_id,
    nullif(nullif(nullif(trim(directors, ' '), ''), 'NA'), '\N') AS director_ids,
    nullif(nullif(nullif(trim(writers, ' '), ''), 'NA'), '\N') AS writer_ids
FROM title_crew

SELECT
    tconst AS imdb_id,
    nullif(nullif(nullif(trim(nconst, ' '), ''), 'NA'), '\N') AS cast_id
FROM title_principals
WHERE trim(category, ' ') IN ('actor', 'actress')

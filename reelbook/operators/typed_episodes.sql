SELECT
    tconst AS imdb_episode_id,
    CASE WHEN trim(parent_tconst, ' ') NOT IN ('', 'NA', '\N')
        THEN trim(parent_tconst, ' ') END AS imdb_title_id,
    CASE WHEN regexp_full_match(season_number, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        THEN try_cast(trunc(try_cast(season_number AS DOUBLE)) AS INTEGER) END AS imdb_season,
    CASE WHEN regexp_full_match(episode_number, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        THEN try_cast(trunc(try_cast(episode_number AS DOUBLE)) AS INTEGER)
    END AS imdb_episode_number
FROM title_episodes

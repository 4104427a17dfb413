SELECT
    tconst AS imdb_id,
    CASE WHEN regexp_full_match(average_rating, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast(average_rating AS DOUBLE))
        THEN try_cast(average_rating AS DOUBLE) END AS imdb_rating
FROM title_ratings

SELECT DISTINCT tconst AS imdb_id, dump_date, try_cast(average_rating AS DOUBLE) AS imdb_rating
FROM rating_snapshots
WHERE regexp_full_match(average_rating, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
    AND isfinite(try_cast(average_rating AS DOUBLE))

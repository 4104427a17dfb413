SELECT
    tconst AS imdb_title_id,
    CASE WHEN primary_title NOT IN ('', 'NA', '\N', ' ') THEN primary_title END AS imdb_name,
    try_cast(regexp_extract(start_year, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) AS title_start_year,
    try_cast(regexp_extract(end_year, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) AS title_end_year,
    try_cast(regexp_extract(runtime_minutes, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) AS runtime,
    CASE WHEN genres NOT IN ('', 'NA', '\N', ' ') THEN genres END AS genres,
    CASE WHEN title_type NOT IN ('', 'NA', '\N', ' ') THEN title_type END AS title_type
FROM title_basics

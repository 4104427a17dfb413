-- uses: dump_line_status
SELECT
    line_no,
    status,
    f[1] AS imdb_title_id,
    CASE WHEN f[3] NOT IN ('', 'NA', '\N', ' ') THEN f[3] END AS imdb_name,
    try_cast(regexp_extract(f[6], '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) AS title_start_year,
    try_cast(regexp_extract(f[7], '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) AS title_end_year,
    try_cast(regexp_extract(f[8], '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) AS runtime,
    CASE WHEN f[9] NOT IN ('', 'NA', '\N', ' ') THEN f[9] END AS genres,
    CASE WHEN f[2] NOT IN ('', 'NA', '\N', ' ') THEN f[2] END AS title_type
FROM (SELECT line_no, status, CASE WHEN status = 'ok' THEN fields END AS f FROM dump_line_status)

-- uses: all_entries, typed_titles
SELECT
    e.type, e.entry_id, e.imdb_title_id AS logged_id,
    t.imdb_title_id AS repaired_id, t.imdb_name AS primary_title
FROM all_entries e
ANTI JOIN typed_titles known ON known.imdb_title_id = e.imdb_title_id
LEFT JOIN typed_titles t
    ON t.imdb_title_id = 'tt' || nullif(regexp_extract(e.imdb_title_id, '[0-9]{7,}'), '')
WHERE e.imdb_title_id IS NOT NULL

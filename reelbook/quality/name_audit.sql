-- uses: all_entries, typed_titles
SELECT e.type, e.entry_id, e.viewer_id, e.imdb_title_id, e.name, t.imdb_name AS primary_title
FROM all_entries e LEFT JOIN typed_titles t ON t.imdb_title_id = e.imdb_title_id

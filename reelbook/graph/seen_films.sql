-- uses: clean_films, typed_titles
SELECT DISTINCT viewer_id, imdb_title_id
FROM clean_films SEMI JOIN typed_titles USING (imdb_title_id)

-- uses: clean_films, clean_series
SELECT * FROM clean_films UNION ALL BY NAME SELECT * FROM clean_series

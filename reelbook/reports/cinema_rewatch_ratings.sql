-- uses: clean_films, typed_titles
SELECT
    imdb_title_id,
    count(*) AS ratings,
    avg(my_rating) AS mean_rating,
    count(*) FILTER (cinema_flag) AS cinema_ratings,
    avg(my_rating) FILTER (cinema_flag) AS cinema_mean,
    avg(my_rating) FILTER (NOT cinema_flag) AS home_mean,
    count(*) FILTER (first_watch_flag) AS first_ratings,
    avg(my_rating) FILTER (first_watch_flag) AS first_mean,
    avg(my_rating) FILTER (NOT first_watch_flag) AS rewatch_mean
FROM clean_films SEMI JOIN typed_titles USING (imdb_title_id)
WHERE my_rating BETWEEN 1 AND 5
GROUP BY imdb_title_id

-- uses: watchlist
WITH dated AS (SELECT *, year(watch_date)::INTEGER AS watch_year FROM watchlist),
top_titles AS (
    SELECT viewer_id, watch_year, imdb_title_id AS top_title_id
    FROM dated WHERE imdb_title_id IS NOT NULL
    GROUP BY viewer_id, watch_year, imdb_title_id
    QUALIFY row_number() OVER (
        PARTITION BY viewer_id, watch_year ORDER BY coalesce(sum(runtime), 0) DESC, imdb_title_id
    ) = 1
)
SELECT
    viewer_id,
    watch_year,
    count(*) FILTER (type = 'Film') AS film_viewings,
    count(*) FILTER (type = 'Series') AS episode_viewings,
    count(DISTINCT imdb_title_id) FILTER (type = 'Series') AS distinct_series,
    coalesce(sum(runtime), 0)::BIGINT AS minutes,
    count(DISTINCT watch_date) AS active_days,
    count(*) FILTER (cinema_flag) AS cinema_visits,
    count(*) FILTER (first_watch_flag) AS first_watches,
    avg(my_rating) FILTER (my_rating BETWEEN 1 AND 5) AS mean_rating,
    top_title_id
FROM dated LEFT JOIN top_titles USING (viewer_id, watch_year)
WHERE watch_year IS NOT NULL
GROUP BY ALL

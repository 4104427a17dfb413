-- uses: watchlist
SELECT
    viewer_id,
    try_cast(floor(release_year / 10) * 10 AS INTEGER) AS release_decade,
    count(*) AS viewings,
    coalesce(sum(runtime) FILTER (type = 'Film'), 0)::BIGINT AS film_minutes,
    coalesce(sum(runtime) FILTER (type = 'Series'), 0)::BIGINT AS series_minutes,
    median((year(watch_date) - release_year)::DOUBLE) AS median_age
FROM watchlist WHERE release_year IS NOT NULL
GROUP BY ALL

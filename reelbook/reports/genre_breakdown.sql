-- uses: watchlist
WITH listed AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY viewer_id) AS all_viewings,
        list_distinct([g FOR g IN string_split(genres, ',') IF g <> '']) AS pieces
    FROM watchlist
)
SELECT
    viewer_id,
    genre,
    count(*) AS viewings,
    coalesce(sum(runtime), 0)::BIGINT AS minutes,
    count(*) / any_value(all_viewings) AS share,
    avg(my_rating) FILTER (my_rating BETWEEN 1 AND 5) AS mean_rating
FROM (
    SELECT *, unnest(CASE WHEN len(pieces) > 0 THEN pieces ELSE ['Unknown'] END) AS genre
    FROM listed
)
GROUP BY viewer_id, genre

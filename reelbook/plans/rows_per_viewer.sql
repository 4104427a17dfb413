-- uses: watchlist, crewlist
WITH viewings AS (
    SELECT
        viewer_id,
        count(*) FILTER (type = 'Film') AS film_rows,
        count(*) FILTER (type = 'Series') AS series_rows
    FROM watchlist GROUP BY viewer_id
)
SELECT
    v.viewer_id, v.film_rows, v.series_rows,
    count(*) FILTER (c.crew_type = 'Director') AS director_rows,
    count(*) FILTER (c.crew_type = 'Writer') AS writer_rows,
    count(*) FILTER (c.crew_type = 'Cast') AS cast_rows
FROM viewings v LEFT JOIN crewlist c ON c.viewer_id = v.viewer_id
GROUP BY ALL

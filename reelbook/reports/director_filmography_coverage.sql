-- uses: clean_films, typed_titles, typed_ratings, item_credits
WITH directed AS (
    SELECT DISTINCT c.crew_id AS director_id, t.imdb_title_id, r.imdb_rating
    FROM item_credits c
    JOIN typed_titles t ON t.imdb_title_id = c.imdb_id
    LEFT JOIN typed_ratings r ON r.imdb_id = c.imdb_id
    WHERE c.crew_type = 'Director' AND c.crew_id <> '' AND t.title_type = 'movie'
), watched AS (SELECT DISTINCT viewer_id, imdb_title_id FROM clean_films),
followers AS (
    SELECT viewer_id, director_id, count(*) AS seen
    FROM watched JOIN directed USING (imdb_title_id) GROUP BY ALL HAVING seen >= 2
)
SELECT
    f.viewer_id, f.director_id, f.seen,
    count(*) AS films,
    f.seen / count(*) AS coverage,
    first(d.imdb_title_id ORDER BY d.imdb_rating DESC NULLS LAST, d.imdb_title_id)
        FILTER (w.viewer_id IS NULL) AS next_title_id
FROM followers f
JOIN directed d ON d.director_id = f.director_id
LEFT JOIN watched w ON w.viewer_id = f.viewer_id AND w.imdb_title_id = d.imdb_title_id
GROUP BY f.viewer_id, f.director_id, f.seen

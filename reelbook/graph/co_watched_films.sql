-- uses: seen_films
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY imdb_title_id) AS audience FROM seen_films)
SELECT
    a.imdb_title_id,
    row_number() OVER (
        PARTITION BY a.imdb_title_id ORDER BY count(*) * count(*) / b.audience DESC, b.imdb_title_id
    )::INTEGER AS place,
    b.imdb_title_id AS other_title_id,
    count(*) AS shared_viewers,
    count(*) / sqrt(a.audience * b.audience) AS similarity
FROM sized a JOIN sized b ON a.viewer_id = b.viewer_id AND a.imdb_title_id <> b.imdb_title_id
GROUP BY a.imdb_title_id, b.imdb_title_id, a.audience, b.audience
HAVING shared_viewers >= 2
QUALIFY place <= 10

-- uses: enrich_films
WITH latest AS (
    SELECT viewer_id, 2 * my_rating AS own, imdb_rating AS public
    FROM enrich_films
    WHERE my_rating BETWEEN 1 AND 5 AND imdb_rating BETWEEN 1 AND 10
    QUALIFY row_number() OVER (
        PARTITION BY viewer_id, imdb_title_id ORDER BY watch_date DESC NULLS LAST, entry_id DESC
    ) = 1
)
SELECT
    viewer_id,
    count(*) AS films,
    avg(own) AS mean_own,
    avg(public) AS mean_public,
    avg(abs(own - public)) AS mean_abs_gap,
    count(*) FILTER (own > public) AS above,
    count(*) FILTER (own < public) AS below,
    CASE WHEN count(DISTINCT own) = 1 OR count(DISTINCT public) = 1 THEN NULL
        WHEN abs(corr(own, public)) <= 1e-9 THEN 0
        ELSE corr(own, public) END AS correlation
FROM latest GROUP BY viewer_id

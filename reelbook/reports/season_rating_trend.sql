-- uses: typed_episodes, typed_ratings
WITH rated AS (
    SELECT
        imdb_title_id, imdb_season AS season, imdb_episode_id,
        imdb_episode_number AS x, imdb_rating AS y
    FROM typed_episodes JOIN typed_ratings ON imdb_id = imdb_episode_id
    WHERE imdb_title_id IS NOT NULL AND season IS NOT NULL AND x IS NOT NULL AND y BETWEEN 1 AND 10
)
SELECT
    imdb_title_id,
    season,
    count(*) AS episodes,
    avg(y) AS mean_rating,
    first(imdb_episode_id ORDER BY y DESC, x, imdb_episode_id) AS best_episode_id,
    CASE WHEN count(DISTINCT x) > 1
        THEN regr_intercept(y, x) + regr_slope(y, x) * min(x) END AS trend_start,
    CASE WHEN count(DISTINCT x) > 1
        THEN regr_intercept(y, x) + regr_slope(y, x) * max(x) END AS trend_end,
    lag(avg(y)) OVER (PARTITION BY imdb_title_id ORDER BY season) AS previous_mean
FROM rated GROUP BY imdb_title_id, season

-- uses: expand_series
WITH listed AS (
    SELECT e.imdb_title_id, e.imdb_season AS season, min(t.title_start_year) AS listed_year
    FROM typed_episodes e JOIN typed_titles t ON t.imdb_title_id = e.imdb_episode_id
    GROUP BY ALL
)
SELECT
    imdb_title_id, season, release_year AS estimated_year, listed_year,
    release_year::BIGINT - listed_year AS error_years,
    count(*) AS viewings
FROM expand_series LEFT JOIN listed USING (imdb_title_id, season)
WHERE season IS NOT NULL AND imdb_episode_id IS NOT NULL
GROUP BY ALL

-- uses: watched_episodes
WITH furthest AS (
    SELECT viewer_id, imdb_title_id, season AS last_season, episode_number AS last_episode
    FROM watched_episodes WHERE season IS NOT NULL AND episode_number IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY viewer_id, imdb_title_id ORDER BY season DESC, episode_number DESC
    ) = 1
)
SELECT
    f.*,
    e.imdb_episode_id AS next_episode_id,
    e.imdb_season AS next_season,
    e.imdb_episode_number AS next_episode,
    count(e.imdb_episode_id) OVER (PARTITION BY f.viewer_id, f.imdb_title_id) AS remaining
FROM furthest f
LEFT JOIN typed_episodes e ON e.imdb_title_id = f.imdb_title_id
    AND e.imdb_episode_number IS NOT NULL
    AND (e.imdb_season > f.last_season
        OR e.imdb_season = f.last_season AND e.imdb_episode_number > f.last_episode)
QUALIFY row_number() OVER (
    PARTITION BY f.viewer_id, f.imdb_title_id
    ORDER BY e.imdb_season, e.imdb_episode_number, e.imdb_episode_id
) = 1

-- uses: clean_series, typed_episodes
SELECT
    s.entry_id, s.viewer_id, s.imdb_title_id, s.season, e.imdb_episode_id,
    e.imdb_episode_number AS episode_number,
    CASE WHEN bool_and(e.imdb_episode_number IS NOT NULL) OVER (PARTITION BY s.entry_id)
        THEN max(e.imdb_episode_number) OVER (PARTITION BY s.entry_id) END AS season_length
FROM clean_series s
LEFT JOIN typed_episodes e
    ON e.imdb_title_id = s.imdb_title_id AND e.imdb_season IS NOT DISTINCT FROM s.season
WHERE s.latest_episode IS NULL OR e.imdb_episode_number <= s.latest_episode

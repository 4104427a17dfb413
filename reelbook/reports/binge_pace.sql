-- uses: watched_episodes
WITH paces AS (
    SELECT s.imdb_title_id, count(*) / (s.watch_duration_days + 1) AS pace
    FROM clean_series s JOIN watched_episodes w USING (entry_id)
    WHERE s.end_date IS NOT NULL AND s.watch_duration_days >= 0 AND w.imdb_episode_id IS NOT NULL
    GROUP BY entry_id, s.imdb_title_id, s.watch_duration_days
)
SELECT
    imdb_title_id,
    count(*) AS entries,
    quantile_cont(pace, 0.5) AS median_pace,
    quantile_cont(pace, 0.9) AS p90_pace,
    count(*) FILTER (pace >= 3) AS binge_entries
FROM paces GROUP BY imdb_title_id

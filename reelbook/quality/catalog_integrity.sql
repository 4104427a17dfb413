-- uses: typed_titles, typed_episodes, typed_ratings, typed_names, item_credits
WITH title_mentions AS (
    SELECT 'unknown_episode' AS problem, imdb_episode_id AS subject_id FROM typed_episodes
    UNION ALL SELECT 'unknown_parent', imdb_title_id FROM typed_episodes
    UNION ALL SELECT 'unknown_rated', imdb_id FROM typed_ratings
    UNION ALL SELECT 'unknown_credited', imdb_id FROM typed_crew
    UNION ALL SELECT 'unknown_credited', imdb_id FROM typed_cast
), offences AS (
    SELECT * FROM title_mentions ANTI JOIN typed_titles ON imdb_title_id = subject_id
    UNION ALL
    SELECT 'unknown_person', crew_id FROM item_credits ANTI JOIN typed_names USING (crew_id)
    WHERE crew_id <> ''
    UNION ALL
    SELECT 'unnumbered', imdb_title_id FROM typed_episodes
    WHERE imdb_season IS NULL OR imdb_episode_number IS NULL
    UNION ALL
    SELECT 'shared_number', imdb_title_id FROM typed_episodes
    WHERE imdb_season IS NOT NULL AND imdb_episode_number IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY imdb_title_id, imdb_season, imdb_episode_number) > 1
    UNION ALL
    SELECT 'no_episodes', imdb_title_id
    FROM typed_titles ANTI JOIN typed_episodes USING (imdb_title_id)
    WHERE title_type IN ('tvSeries', 'tvMiniSeries')
)
SELECT problem, subject_id, count(*) AS row_count
FROM offences WHERE subject_id IS NOT NULL GROUP BY ALL

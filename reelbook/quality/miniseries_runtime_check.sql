-- uses: typed_titles, typed_episodes
WITH lengths AS (
    SELECT
        s.imdb_title_id, s.runtime AS listed_runtime, count(*) AS episodes,
        count(own.runtime) AS timed, sum(own.runtime) AS minutes
    FROM typed_titles s
    JOIN typed_episodes e ON e.imdb_title_id = s.imdb_title_id
    LEFT JOIN typed_titles own ON own.imdb_title_id = e.imdb_episode_id AND own.runtime > 0
    WHERE s.title_type = 'tvMiniSeries' AND s.runtime IS NOT NULL
    GROUP BY ALL
)
SELECT
    imdb_title_id, listed_runtime, episodes,
    minutes / timed AS mean_episode_runtime,
    abs(listed_runtime * timed - minutes) < abs(listed_runtime * timed - minutes * episodes)
        AS per_episode
FROM lengths WHERE episodes >= 2 AND timed > 0

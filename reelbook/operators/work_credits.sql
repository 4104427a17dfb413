-- uses: item_credits, typed_episodes, typed_names
SELECT
    coalesce(e.imdb_title_id, c.imdb_id) AS work_id, c.crew_id, c.crew_type, n.crew_name,
    count(DISTINCT c.imdb_id) AS items
FROM item_credits c
LEFT JOIN typed_episodes e ON e.imdb_episode_id = c.imdb_id
LEFT JOIN typed_names n ON n.crew_id = c.crew_id
WHERE c.crew_id <> ''
GROUP BY ALL

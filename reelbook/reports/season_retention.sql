-- uses: clean_series, typed_titles
SELECT
    s.imdb_title_id,
    s.season,
    count(DISTINCT s.viewer_id) AS viewers,
    count(DISTINCT s.viewer_id) FILTER (s.end_date IS NOT NULL) AS finishers,
    count(DISTINCT n.viewer_id) AS continuers,
    continuers / viewers AS retention
FROM clean_series s
JOIN typed_titles t ON t.imdb_title_id = s.imdb_title_id
LEFT JOIN (SELECT DISTINCT imdb_title_id, viewer_id, season FROM clean_series) n
    ON n.imdb_title_id = s.imdb_title_id AND n.viewer_id = s.viewer_id
    AND n.season = s.season::BIGINT + 1
WHERE s.season IS NOT NULL
GROUP BY s.imdb_title_id, s.season

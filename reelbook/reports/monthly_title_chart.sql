-- uses: watchlist
WITH ranked AS (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY chart_month, type ORDER BY viewers DESC, viewings DESC, imdb_title_id
        )::INTEGER AS place
    FROM (
        SELECT
            date_trunc('month', watch_date)::DATE AS chart_month, type, imdb_title_id, name,
            count(DISTINCT viewer_id) AS viewers, count(*) AS viewings
        FROM watchlist SEMI JOIN typed_titles USING (imdb_title_id)
        WHERE watch_date IS NOT NULL GROUP BY ALL
    )
)
SELECT
    r.chart_month, r.type, r.place, r.imdb_title_id, r.name, r.viewers, r.viewings,
    p.place AS previous_place
FROM ranked r
LEFT JOIN ranked p ON p.type = r.type AND p.imdb_title_id = r.imdb_title_id
    AND p.chart_month + INTERVAL 1 MONTH = r.chart_month
WHERE r.place <= 10

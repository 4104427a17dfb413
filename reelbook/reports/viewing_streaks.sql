-- uses: watchlist
WITH marked AS (
    SELECT
        *,
        watch_date - dense_rank() OVER (PARTITION BY viewer_id ORDER BY watch_date)::INTEGER AS run
    FROM watchlist WHERE watch_date IS NOT NULL
), runs AS (
    SELECT
        viewer_id, min(watch_date) AS first_day, max(watch_date) AS last_day,
        count(DISTINCT watch_date)::INTEGER AS streak_days, count(*) AS viewings,
        coalesce(sum(runtime), 0)::BIGINT AS minutes
    FROM marked GROUP BY viewer_id, run
)
SELECT
    *,
    row_number() OVER (PARTITION BY viewer_id ORDER BY streak_days DESC, first_day) = 1
        AS is_longest
FROM runs WHERE streak_days >= 2

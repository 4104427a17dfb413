-- uses: watchlist
SELECT
    viewer_id,
    watch_date,
    minutes,
    sum(minutes) OVER (
        PARTITION BY viewer_id ORDER BY watch_date RANGE INTERVAL 6 DAYS PRECEDING
    )::BIGINT AS minutes_7d,
    sum(minutes) OVER (PARTITION BY viewer_id, year(watch_date) ORDER BY watch_date)::BIGINT
        AS minutes_year_to_date
FROM (
    SELECT viewer_id, watch_date, coalesce(sum(runtime), 0)::BIGINT AS minutes
    FROM watchlist WHERE watch_date IS NOT NULL GROUP BY ALL
)

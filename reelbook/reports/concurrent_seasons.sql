-- uses: clean_series
WITH days AS (
    SELECT
        viewer_id, start_date + days_in::INTEGER AS day,
        count(*) AS under_way, count(*) FILTER (days_in = 0) AS started
    FROM (
        SELECT *, unnest(range(watch_duration_days + 1)) AS days_in
        FROM clean_series WHERE watch_duration_days >= 0
    )
    GROUP BY ALL
)
SELECT
    viewer_id,
    sum(started)::BIGINT AS entries,
    max(under_way) AS peak_seasons,
    first(day ORDER BY under_way DESC, day) AS peak_date,
    count(*) AS covered_days,
    count(*) FILTER (under_way >= 2) AS overlap_days
FROM days GROUP BY viewer_id

-- uses: viewings_by_period
SELECT
    period,
    coalesce(type, 'All') AS type,
    count(*) AS viewings,
    count(DISTINCT viewer_id) AS viewers,
    coalesce(sum(runtime), 0)::BIGINT AS minutes,
    count(*) - count(runtime) AS untimed
FROM viewings_by_period v
GROUP BY GROUPING SETS ((period, v.type), (period))

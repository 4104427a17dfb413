-- uses: watchlist, crewlist
SELECT
    output_name, type, crew_type,
    count(*) AS row_count,
    count(DISTINCT viewer_id) AS viewers,
    count(DISTINCT imdb_id) AS items,
    coalesce(sum(runtime), 0)::BIGINT AS minutes
FROM (
    SELECT 'Watchlist' AS output_name, 'All' AS crew_type, * FROM watchlist
    UNION ALL BY NAME
    SELECT 'Crewlist' AS output_name, * FROM crewlist
)
GROUP BY ALL

-- uses: crewlist, edited_crewlist
SELECT
    entry_id, viewer_id, imdb_id, crew_type,
    count(*) FILTER (NOT edited) AS old_rows,
    count(*) FILTER (edited) AS new_rows
FROM (SELECT *, false AS edited FROM crewlist UNION ALL SELECT *, true FROM edited_crewlist)
WHERE type = 'Series'
GROUP BY ALL
HAVING old_rows <> new_rows

-- uses: typed_titles, parse_title_dump
WITH newer AS (SELECT * EXCLUDE (line_no, status) FROM parse_title_dump WHERE status = 'ok'),
alike AS (SELECT * FROM newer INTERSECT SELECT * FROM typed_titles)
SELECT
    *,
    CASE WHEN imdb_title_id IN (SELECT imdb_title_id FROM alike) THEN 'unchanged'
        WHEN imdb_title_id IN (SELECT imdb_title_id FROM typed_titles) THEN 'updated'
        ELSE 'inserted' END AS outcome
FROM newer
UNION ALL
SELECT
    *,
    CASE WHEN imdb_title_id IN (SELECT fields[1] FROM dump_line_status WHERE status = 'field_count')
        THEN 'held' ELSE 'deleted' END
FROM typed_titles ANTI JOIN newer USING (imdb_title_id)

-- uses: typed_crew, typed_cast
WITH lists AS (
    SELECT imdb_id, 'Director' AS crew_type, string_split(director_ids, ',') AS ids FROM typed_crew
    UNION ALL
    SELECT imdb_id, 'Writer', string_split(writer_ids, ',') FROM typed_crew
)
SELECT
    imdb_id,
    crew_type,
    unnest(CASE WHEN ids IS NULL THEN [NULL] WHEN ids[-1] = '' THEN ids[:-2] ELSE ids END)
        AS crew_id
FROM lists
UNION ALL
SELECT imdb_id, 'Cast', cast_id FROM typed_cast

-- uses: usable_snapshots
WITH numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY imdb_id ORDER BY dump_date)
            - row_number() OVER (PARTITION BY imdb_id, imdb_rating ORDER BY dump_date) AS run
    FROM usable_snapshots
)
SELECT
    imdb_id,
    min(dump_date) AS valid_from,
    lead(min(dump_date)) OVER (PARTITION BY imdb_id ORDER BY min(dump_date)) AS valid_to,
    imdb_rating,
    count(*) AS snapshots
FROM numbered
GROUP BY imdb_id, imdb_rating, run

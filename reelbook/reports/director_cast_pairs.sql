-- uses: crewlist
WITH credits AS (SELECT DISTINCT * FROM crewlist WHERE crew_id <> '')
SELECT
    d.crew_id AS director_id,
    c.crew_id AS cast_id,
    count(DISTINCT imdb_id) AS items,
    count(DISTINCT d.imdb_title_id) AS titles,
    count(*) AS viewings,
    count(DISTINCT d.viewer_id) AS viewers
FROM credits d JOIN credits c USING (type, entry_id, imdb_id)
WHERE d.crew_type = 'Director' AND c.crew_type = 'Cast' AND d.crew_id <> c.crew_id
GROUP BY ALL
HAVING items >= 2

-- uses: crewlist
SELECT
    viewer_id,
    crew_type,
    row_number() OVER (
        PARTITION BY viewer_id, crew_type
        ORDER BY coalesce(sum(runtime), 0) DESC, count(*) DESC, crew_id
    )::INTEGER AS place,
    crew_id,
    crew_name,
    count(*) AS viewings,
    count(DISTINCT imdb_title_id) AS titles,
    coalesce(sum(runtime), 0)::BIGINT AS minutes,
    avg(my_rating) FILTER (my_rating BETWEEN 1 AND 5) AS mean_rating
FROM (SELECT DISTINCT * FROM crewlist WHERE crew_id <> '')
GROUP BY viewer_id, crew_type, crew_id, crew_name
QUALIFY place <= 10

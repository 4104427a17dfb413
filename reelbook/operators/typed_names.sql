SELECT
    nconst AS crew_id,
    nullif(nullif(nullif(trim(primary_name, ' '), ''), 'NA'), '\N') AS crew_name
FROM name_basics

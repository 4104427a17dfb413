WITH checked AS (
    SELECT
        line_no,
        string_split(raw_line, chr(9)) AS fields,
        CASE WHEN raw_line IS NULL OR raw_line = '' THEN 'blank'
            WHEN fields[1] = 'tconst' THEN 'header'
            WHEN len(fields) <> 9 THEN 'field_count'
            WHEN NOT regexp_full_match(fields[1], 'tt[0-9]+') THEN 'bad_id' END AS fault
    FROM title_dump_lines
)
SELECT
    line_no,
    fields,
    CASE WHEN fault IS NOT NULL THEN fault
        WHEN line_no < max(line_no) OVER (PARTITION BY fields[1], fault) THEN 'superseded'
        ELSE 'ok' END AS status
FROM checked

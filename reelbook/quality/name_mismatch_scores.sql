-- uses: name_audit
WITH keyed AS (
    -- DuckDB lower-cases letter by letter, so a word's final sigma is put in first.
    SELECT
        *,
        regexp_replace(lower(regexp_replace(name, '(\pL)Σ(\PL|$)', '\1ς\2', 'g')),
            '[^\pL\pN]', '', 'g') AS name_key,
        regexp_replace(lower(regexp_replace(primary_title, '(\pL)Σ(\PL|$)', '\1ς\2', 'g')),
            '[^\pL\pN]', '', 'g') AS title_key
    FROM name_audit
), cut AS (
    SELECT
        *,
        list_distinct([name_key[i:i + 2] FOR i IN range(1, greatest(length(name_key) - 1, 2))])
            AS grams
    FROM keyed
), scored AS (
    SELECT
        *,
        CASE WHEN name_key <> '' AND title_key <> ''
            THEN len([g FOR g IN grams IF contains(title_key, g)]) / len(grams) END AS score
    FROM cut
)
SELECT
    type, entry_id, viewer_id, imdb_title_id, name, primary_title, score,
    CASE WHEN score IS NULL THEN 'unchecked'
        WHEN name_key = title_key THEN 'same'
        WHEN score >= 0.5 THEN 'close'
        ELSE 'suspect' END AS verdict
FROM scored

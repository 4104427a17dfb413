-- uses: all_entries
SELECT
    type, entry_id, viewer_id, imdb_title_id,
    min(entry_id) OVER viewing AS kept_entry_id,
    count(*) OVER viewing AS copies
FROM all_entries
WHERE imdb_title_id IS NOT NULL AND coalesce(watch_date, start_date) IS NOT NULL
WINDOW viewing AS (PARTITION BY type, viewer_id, imdb_title_id, watch_date, start_date, season)
QUALIFY entry_id <> kept_entry_id

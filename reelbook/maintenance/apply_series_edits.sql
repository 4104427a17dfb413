SELECT
    entry_id, viewer_id, show_name, season, start_date, end_date, imdb, watched_with,
    latest_episode, logged_at
FROM series_log ANTI JOIN series_edits USING (entry_id)
UNION ALL
SELECT
    entry_id, viewer_id, show_name, season, start_date, end_date, imdb, watched_with,
    latest_episode, edited_at
FROM series_edits
QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY edited_at DESC, edit_id DESC) = 1
    AND edit_kind <> 'delete'

-- uses: merge_title_dump
SELECT * EXCLUDE (outcome) FROM merge_title_dump WHERE outcome <> 'deleted'

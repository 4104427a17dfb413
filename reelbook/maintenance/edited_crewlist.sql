-- uses: crewlist
-- swaps: season_log = apply_series_edits
SELECT * FROM crewlist

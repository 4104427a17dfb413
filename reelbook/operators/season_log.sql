SELECT * FROM series_log

-- uses: watchlist
SELECT *, 'all' AS period FROM watchlist
UNION ALL SELECT *, coalesce(strftime(watch_date, '%Y'), 'undated') FROM watchlist
UNION ALL SELECT *, strftime(watch_date, '%Y-%m') FROM watchlist WHERE watch_date IS NOT NULL

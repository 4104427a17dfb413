"""Reports on viewers, watch time, titles, series, and cast and crew."""

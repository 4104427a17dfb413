"""Data quality checks for the manually maintained logs, the catalogue and the estimates."""

"""Column expressions for cell parsing, episode estimates, fuzzy matching and shared metrics."""

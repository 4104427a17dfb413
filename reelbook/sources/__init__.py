"""I/O for input files, persisted tables and scratch storage."""

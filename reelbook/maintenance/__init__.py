"""Incrementally update stored tables with newer dumps, edits and later dates."""

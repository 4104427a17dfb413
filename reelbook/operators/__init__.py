"""Core transformations that build the Watchlist and the Crewlist from the raw tables."""

"""Models trained on the logs: scores, predictions, recommendations and taste clusters."""

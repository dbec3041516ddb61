"""Answer free-text business questions in batch, using only computed metrics."""

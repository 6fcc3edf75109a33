"""Data sources and sinks: landing zone feeds, the store's tables and results, and databases."""

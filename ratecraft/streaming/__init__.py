"""The rating event feed: deduplication, running counts and current ratings."""

"""Models that estimate values missing from the feeds."""

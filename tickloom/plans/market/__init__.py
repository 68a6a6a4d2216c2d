"""Market statistics and indicators."""

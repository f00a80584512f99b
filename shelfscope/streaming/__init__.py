"""streaming of shelfscope."""

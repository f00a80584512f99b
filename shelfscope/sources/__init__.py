"""sources of shelfscope."""

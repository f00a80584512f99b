"""operators of shelfscope."""

"""functions of shelfscope."""

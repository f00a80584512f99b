"""plans of shelfscope."""

"""Change detection between full-history deliveries, and incremental mart updates."""

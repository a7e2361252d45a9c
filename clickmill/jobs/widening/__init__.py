"""Jobs that enrich user actions with site and item attributes."""

"""Silver layer: typed, cleaned and deduplicated records."""

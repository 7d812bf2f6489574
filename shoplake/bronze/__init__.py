"""Bronze layer: raw feeds with lineage metadata."""

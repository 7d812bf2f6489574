"""Dashboard metrics computed from the gold and feature tables."""

"""Spark MLlib models trained on the feature tables."""

"""Clickstream analytics: sessions, the conversion funnel and active customers."""

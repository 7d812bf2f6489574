"""A retail data lake on Spark that builds clean tables, KPIs, features and reports from raw feeds."""

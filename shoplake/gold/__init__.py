"""Gold layer: the business KPI tables."""

"""Feature layer: labelled tables for churn, demand, order risk and delivery delay."""

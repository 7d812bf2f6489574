"""Audit trail, step log and audit queries for pipeline runs."""

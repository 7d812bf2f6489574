"""Readers and writers: raw feeds, the Parquet lake, updatable tables and the serving database."""

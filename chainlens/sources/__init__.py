"""Readers and writers: Parquet exports, topic envelopes, seed CSV files."""

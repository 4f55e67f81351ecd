"""Readers: delimited drop files, typed weather history and Parquet tables."""

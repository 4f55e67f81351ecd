"""User-level jobs, one module per domain.

Each module offers DataFrame-in, DataFrame-out functions plus ``*_job``
functions that bind them to a folder of Parquet tables.
"""

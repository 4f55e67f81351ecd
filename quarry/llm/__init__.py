"""Operators for preparing language-model training corpora.

Each module holds one operator over DataFrames of documents and the function
``(spark, folder)`` that applies it to a folder of Parquet tables.  Nothing
outside this package depends on it.
"""

"""Integer jobs: prime factor reports and squared norms of integer vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.numbers import non_null_count, squared_norm, with_prime_factors
from quarry.session import checkpoint_root, work_path
from quarry.sources.tables import read_table


def factor_lists(df: DataFrame, column: str = "n") -> DataFrame:
    """``n, factors`` (array) for each distinct non-null value of ``column``.

    Values are de-duplicated first, so a repeated value is factorised once.
    """
    distinct = df.select(F.col(column).alias("n")).where(F.col("n").isNotNull()).distinct()
    return with_prime_factors(distinct, "n", "factors")


def prime_factor_report(df: DataFrame, column: str = "n") -> DataFrame:
    """``n, factors`` with factors joined by ',' (``12`` gives ``2,2,3``; below 2 gives ``1``)."""
    return report_of_lists(factor_lists(df, column))


def report_of_lists(lists: DataFrame) -> DataFrame:
    """The joined-text report of a ``factor_lists`` result."""
    return lists.select(
        F.col("n").cast("int").alias("n"), F.array_join(F.col("factors").cast("array<string>"), ",").alias("factors")
    )


def distinct_primes(df: DataFrame, column: str = "n") -> DataFrame:
    """Every distinct prime dividing some value of ``column``."""
    return primes_of_lists(factor_lists(df, column))


def primes_of_lists(lists: DataFrame) -> DataFrame:
    """Distinct primes of a ``factor_lists`` result."""
    # inline of one-field structs; plain explode of this array runs far slower here
    as_rows = F.transform("factors", lambda p: F.struct(p.alias("prime")))
    primes = lists.select(F.inline(as_rows)).where(F.col("prime") > 1)
    return primes.distinct().select(F.col("prime").cast("int"))


def squared_norms(df: DataFrame, id_col: str = "vec_id", values: str = "vals") -> DataFrame:
    """Per vector: exact sum of squares of non-null elements and their count."""
    return df.select(
        id_col, squared_norm(values).alias("sq_norm"), non_null_count(values).alias("n_values")
    )


def integer_ranges(spark: SparkSession, ranges: list[tuple[int, int]], column: str = "n") -> DataFrame:
    """Integers of several inclusive ranges as one distributed column (empty ranges skipped)."""
    parts = [spark.range(lo, hi + 1).select(F.col("id").cast("int").alias(column)) for lo, hi in ranges if hi >= lo]
    if not parts:
        return spark.createDataFrame([], f"{column} int")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------------------
# Bindings to a folder of tables.


def prime_factor_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Factor lists per distinct value; also writes the distinct primes found as a table.

    The values are factorised once: the factor lists are checkpointed and both
    the table of primes and the returned report are read from them.
    """
    checkpoint_root(spark)
    lists = factor_lists(read_table(spark, folder, "factor_inputs")).checkpoint(eager=True)
    path = work_path(spark, "distinct-primes")
    primes_of_lists(lists).orderBy("prime").write.parquet(path)
    print(f"{spark.read.parquet(path).count()} distinct primes written to {path}")
    return report_of_lists(lists)


def distinct_primes_job(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_primes(read_table(spark, folder, "factor_inputs"))


def squared_norms_job(spark: SparkSession, folder: str) -> DataFrame:
    return squared_norms(read_table(spark, folder, "int_vectors"))

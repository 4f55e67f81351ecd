"""Yearly revenue reports over bookings from several ledgers.

Bookings are ``source, year, euros``.  Sums are exact 64-bit integers (single
entries reach 2^31 - 1, so 32-bit sums would overflow); repeated rows count
each time.  Ledgers are merged by union, never on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.topk import top_k
from quarry.session import checkpoint_root
from quarry.sources.tables import read_table


def _sum_euros() -> F.Column:
    return F.coalesce(F.sum(F.col("euros").cast("bigint")), F.lit(0)).cast("bigint")


def merge_ledgers(ledgers: Sequence[DataFrame]) -> DataFrame:
    """All ledgers' bookings in one table, duplicates kept."""
    return reduce(lambda a, b: a.unionByName(b), ledgers)


def ledger_year_totals(entries: DataFrame) -> DataFrame:
    """Per (source, year) before merging: exact total and row count."""
    dated = entries.where(F.col("year").isNotNull())
    return dated.groupBy("source", "year").agg(
        _sum_euros().alias("total_euros"), F.count(F.lit(1)).alias("n_entries")
    )


def period_totals(entries: DataFrame) -> DataFrame:
    """Per year over all ledgers: total, row count and number of ledgers."""
    dated = entries.where(F.col("year").isNotNull())
    return dated.groupBy("year").agg(
        _sum_euros().alias("total_euros"),
        F.count(F.lit(1)).alias("n_entries"),
        F.count_distinct("source").alias("n_sources"),
    )


def period_lookup(entries: DataFrame, year: int) -> DataFrame:
    """The merged total of one year; no row if the year has no entries.

    The year filter is applied before aggregating so it reaches the scan.
    """
    rows = entries.where(F.col("year") == F.lit(year))
    return rows.groupBy("year").agg(_sum_euros().alias("total_euros"), F.count(F.lit(1)).alias("n_entries"))


def best_period(entries: DataFrame) -> DataFrame:
    """The year with the highest merged total; ties to the earlier year."""
    totals = period_totals(entries)
    best = top_k(totals, [F.col("total_euros").desc(), F.col("year").asc()], 1)
    return best.select("year", "total_euros")


def best_raw_entry(entries: DataFrame) -> DataFrame:
    """The single booking with the highest amount, before any totalling."""
    rows = entries.where(F.col("euros").isNotNull())
    order = [F.col("euros").desc(), F.col("year").asc_nulls_last(), F.col("source").asc()]
    return top_k(rows, order, 1).select("source", "year", "euros")


# ---------------------------------------------------------------------------
# Bindings to a folder of tables.


def revenue_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "revenue_entries")


def ledger_year_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    return ledger_year_totals(revenue_table(spark, folder))


def period_lookup_job(spark: SparkSession, folder: str, year: int = 2019) -> DataFrame:
    return period_lookup(revenue_table(spark, folder), year)


def best_period_job(spark: SparkSession, folder: str) -> DataFrame:
    return best_period(revenue_table(spark, folder))


def best_raw_entry_job(spark: SparkSession, folder: str) -> DataFrame:
    return best_raw_entry(revenue_table(spark, folder))


def yearly_sales_report_job(spark: SparkSession, folder: str, year: int = 2019) -> DataFrame:
    """Merged totals per year; also prints the requested year and the best year.

    The per-year report (one row per year) is computed once and checkpointed;
    the printed lines are read from it, so the bookings are scanned once.
    """
    checkpoint_root(spark)
    report = period_totals(revenue_table(spark, folder)).checkpoint(eager=True)
    for r in report.where(F.col("year") == F.lit(year)).collect():
        print(f"total of {r['year']}: {r['total_euros']} euros over {r['n_entries']} entries")
    best = top_k(report, [F.col("total_euros").desc(), F.col("year").asc()], 1)
    for r in best.collect():
        print(f"best year: {r['year']} with {r['total_euros']} euros")
    return report

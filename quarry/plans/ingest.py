"""Order-line ingest: validate, quarantine, and keep one current row per line.

A row is valid when its ORDERDATE reads strictly as ``M/d/yyyy H:mm`` and its
quantity and unit price are present and above 0.  Invalid rows go to a
quarantine table with a reason, partitioned by batch; a re-run replaces only
what the same batch wrote before for the same drop files, so it neither loses
nor doubles rows.  Valid rows are merged into the clean table keyed by (ORDERNUMBER, ORDERLINENUMBER); a line re-sent
in a later drop file (greater SOURCE_FILE) replaces the earlier one.

The clean table is laid out in ranges of ``orders_per_bucket`` order numbers.
Order numbers grow as orders are placed, so a drop file mostly touches the
newest range plus the few older ranges of its re-sent or late lines; only
those ranges are rewritten.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.money import TOTAL_TYPE, line_amount, total
from quarry.operators.upsert import latest_per_key, merge_latest, read_latest_table, read_summary
from quarry.operators.versions import folder_names
from quarry.session import checkpoint_root, work_path
from quarry.sources.delimited import ORDER_LINE_SCHEMA, read_order_line_files, with_order_ts
from quarry.sources.tables import read_table

KEYS = ["ORDERNUMBER", "ORDERLINENUMBER"]
CLEAN_COLUMNS = [
    "ORDERNUMBER", "ORDERLINENUMBER", "order_ts", "QUANTITYORDERED", "PRICEEACH", "amount",
    "STATUS", "CUSTOMERNAME", "PRODUCTCODE", "SOURCE_FILE",
]


def with_rejection_reason(lines: DataFrame) -> DataFrame:
    """Add ``reason``: why the row cannot be loaded, null for a valid row."""
    if "order_ts" not in lines.columns:
        lines = with_order_ts(lines)
    checks = [
        (F.col("ORDERNUMBER").isNull() | F.col("ORDERLINENUMBER").isNull(), "missing order or line number"),
        (F.col("order_ts").isNull(), "ORDERDATE is not M/d/yyyy H:mm"),
        (F.col("QUANTITYORDERED").isNull(), "missing QUANTITYORDERED"),
        (F.col("QUANTITYORDERED") <= 0, "QUANTITYORDERED not above 0"),
        (F.col("PRICEEACH").isNull(), "missing PRICEEACH"),
        (F.col("PRICEEACH").isNaN() | (F.col("PRICEEACH") <= 0), "PRICEEACH not above 0"),
    ]
    reason = F.lit(None).cast("string")
    for cond, why in reversed(checks):
        reason = F.when(cond, F.lit(why)).otherwise(reason)
    return lines.withColumn("reason", reason)


def clean_rows(checked: DataFrame) -> DataFrame:
    """Valid rows in clean-table shape, with the exact amount."""
    valid = checked.where(F.col("reason").isNull())
    return valid.withColumn("amount", line_amount("QUANTITYORDERED", "PRICEEACH")).select(*CLEAN_COLUMNS)


def current_lines(lines: DataFrame) -> DataFrame:
    """The clean table computed in one pass over ``lines`` (no storage)."""
    return latest_per_key(clean_rows(with_rejection_reason(lines)), KEYS, ["SOURCE_FILE"])


ORDERS_PER_BUCKET = 100_000


def order_range_bucket(orders_per_bucket: int = ORDERS_PER_BUCKET):
    return F.floor(F.col("ORDERNUMBER") / F.lit(orders_per_bucket))


def quarantine_rows(rejected: DataFrame, quarantine_path: str, batch: str) -> None:
    """Put rejected rows into the ``batch`` of the quarantine table, in place of its former rows of the same drop files.

    A batch is one folder however many drop files it has, since small deliveries come by the thousand.
    """
    spark = rejected.sparkSession
    rows = rejected
    checkpoint_root(spark)
    for name in folder_names(spark, quarantine_path):
        if unquote(name) == f"batch={batch or '__HIVE_DEFAULT_PARTITION__'}":
            rejected = rejected.checkpoint()
            former = spark.read.schema(rejected.schema).parquet(f"{quarantine_path}/{name}")
            again = rejected.select(F.col("SOURCE_FILE").alias("_again")).distinct()
            rows = rejected.unionByName(former.join(again, F.col("SOURCE_FILE").eqNullSafe(F.col("_again")), "left_anti"))
    (
        rows.withColumn("batch", F.lit(batch)).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch")
        .parquet(quarantine_path)
    )


def stored_rows(checked: DataFrame) -> DataFrame:
    """Checked rows in the checkpoint folder, so that several jobs read them and the drop files are parsed once.

    Valid rows are stored without the columns that only the quarantine table keeps.
    """
    checkpoint_root(checked.sparkSession)
    rejected_only = [c for c in ORDER_LINE_SCHEMA.names if c in checked.columns and c not in CLEAN_COLUMNS]
    return checked.withColumns({c: F.when(F.col("reason").isNotNull(), F.col(c)) for c in rejected_only}).checkpoint()


def ingest_batch(
    lines: DataFrame, clean_path: str, quarantine_path: str, orders_per_bucket: int = ORDERS_PER_BUCKET, batch: str = "",
    order: Sequence[str] = ("SOURCE_FILE",), **options,
) -> None:
    """Quarantine the invalid rows of ``lines`` and upsert the valid ones.

    ``batch`` names this load: the same name again replaces its rejected rows.  Of a line's
    rows the greatest by ``order`` stays; ``options`` go to ``merge_latest``.
    """
    checked = stored_rows(with_rejection_reason(lines))
    quarantine_rows(checked.where(F.col("reason").isNotNull()), quarantine_path, batch)
    merge_latest(
        clean_rows(checked), clean_path, KEYS, order, bucket=order_range_bucket(orders_per_bucket), stored=True, **options
    )


def ingest_order_line_files(
    spark: SparkSession, drop_folder: str, clean_path: str, quarantine_path: str, orders_per_bucket: int = ORDERS_PER_BUCKET
) -> DataFrame:
    """Load every drop file under ``drop_folder``; returns the clean table."""
    ingest_batch(read_order_line_files(spark, drop_folder), clean_path, quarantine_path, orders_per_bucket, drop_folder)
    return read_clean_table(spark, clean_path)


def read_clean_table(spark: SparkSession, clean_path: str) -> DataFrame:
    table = read_latest_table(spark, clean_path)
    if table is None:
        raise FileNotFoundError(clean_path)
    return table.select(*CLEAN_COLUMNS)


LOAD_REPORT = f"version int, n_lines long, n_added long, n_changed long, total_amount {TOTAL_TYPE}"


def file_groups(lines: DataFrame, groups: int) -> list[tuple[int, str, str]]:
    """Cut the drop files, in name order, into ``groups`` of about equal number: ``(group, first file, last file)``.

    Groups are numbered from 1; with fewer files than groups, some numbers have none.
    """
    files = lines.select("SOURCE_FILE").distinct()
    at = F.row_number().over(Window.orderBy("SOURCE_FILE")) - 1  # one row for each drop file
    group = F.floor(at * groups / F.lit(files.count())) + 1
    ends = files.select("SOURCE_FILE", group.cast("int").alias("group")).groupBy("group").agg(
        F.min("SOURCE_FILE").alias("first"), F.max("SOURCE_FILE").alias("last")
    )
    return [tuple(r) for r in ends.orderBy("group").collect()]  # at most one row a group


def load_in_versions(lines: DataFrame, clean_path: str, quarantine_path: str, loads: int = 10) -> DataFrame:
    """Load drop files in successive loads, each of which publishes a whole version of the clean table.

    Returns what each load changed: ``version, n_lines, n_added, n_changed, total_amount``.  The
    report is published with the table, so a job that was stopped goes on after the last load
    whose version is complete.  All versions stay readable with ``read_latest_table``.
    """
    spark = lines.sparkSession
    done = read_summary(spark, clean_path)
    loaded = {r.version for r in done.select("version").collect()} if done is not None else set()  # a row for each load
    for number, first, last in file_groups(lines, loads):
        if number in loaded:
            continue

        def changes(before: DataFrame, after: DataFrame, report: DataFrame | None) -> DataFrame:
            was = before.select(*KEYS, F.struct("STATUS", "amount").alias("was"))
            joined = after.join(was, KEYS, "left")
            now = F.struct("STATUS", "amount")
            step = joined.agg(
                F.count_if(F.col("was").isNull()).alias("n_added"),
                F.count_if(F.col("was").isNotNull() & (F.col("was") != now)).alias("n_changed"),
                (total("amount") - total("was.amount")).alias("gain"),
            )
            last = None if report is None else report.orderBy(F.col("version").desc()).first()
            new = step.select(
                F.lit(number).alias("version"), (F.lit(last.n_lines if last else 0) + F.col("n_added")).cast("long").alias("n_lines"),
                "n_added", "n_changed", (F.lit(last.total_amount if last else 0) + F.col("gain")).cast(TOTAL_TYPE).alias("total_amount"),
            )
            return new if report is None else report.unionByName(new)

        ingest_batch(
            lines.where(F.col("SOURCE_FILE").between(first, last)), clean_path, quarantine_path, batch=f"load-{number}",
            order=["SOURCE_FILE", "STATUS", "amount"], keep=None, summarise=changes,
        )
    report = read_summary(spark, clean_path)
    return report if report is not None else spark.createDataFrame([], LOAD_REPORT)


def order_table_versions_job(spark: SparkSession, folder: str) -> DataFrame:
    return load_in_versions(read_table(spark, folder, "order_lines"), work_path(spark, "clean"), work_path(spark, "quarantine"))


def quarantine_summary(lines: DataFrame) -> DataFrame:
    """Rejected rows per drop file and reason: ``SOURCE_FILE, reason, n_rows``."""
    rejected = with_rejection_reason(lines).where(F.col("reason").isNotNull())
    return rejected.groupBy("SOURCE_FILE", "reason").agg(F.count(F.lit(1)).alias("n_rows"))


def quarantine_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return quarantine_summary(read_table(spark, folder, "order_lines"))

"""Delimited text files: generic reader and the order-line drop-file format.

Order lines arrive as semicolon-separated files with a header in every file;
text fields that contain the separator are quoted, and a quote inside a
quoted field is doubled.  Files are read with a declared schema (no schema
inference pass, no surprises from a dirty first file) in PERMISSIVE mode, so
a malformed numeric cell becomes null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quarry.functions.parsing import order_timestamp

# The 26 columns of an order-line drop file, in file order.
ORDER_LINE_SCHEMA = T.StructType(
    [
        T.StructField("ORDERNUMBER", T.LongType()),
        T.StructField("QUANTITYORDERED", T.IntegerType()),
        T.StructField("PRICEEACH", T.DoubleType()),
        T.StructField("ORDERLINENUMBER", T.IntegerType()),
        T.StructField("SALES", T.DoubleType()),
        T.StructField("ORDERDATE", T.StringType()),
        T.StructField("STATUS", T.StringType()),
        T.StructField("QTR_ID", T.IntegerType()),
        T.StructField("MONTH_ID", T.IntegerType()),
        T.StructField("YEAR_ID", T.IntegerType()),
        T.StructField("PRODUCTLINE", T.StringType()),
        T.StructField("MSRP", T.IntegerType()),
        T.StructField("PRODUCTCODE", T.StringType()),
        T.StructField("CUSTOMERNAME", T.StringType()),
        T.StructField("PHONE", T.StringType()),
        T.StructField("ADDRESSLINE1", T.StringType()),
        T.StructField("ADDRESSLINE2", T.StringType()),
        T.StructField("CITY", T.StringType()),
        T.StructField("STATE", T.StringType()),
        T.StructField("POSTALCODE", T.StringType()),
        T.StructField("COUNTRY", T.StringType()),
        T.StructField("TERRITORY", T.StringType()),
        T.StructField("CONTACTLASTNAME", T.StringType()),
        T.StructField("CONTACTFIRSTNAME", T.StringType()),
        T.StructField("DEALSIZE", T.StringType()),
        T.StructField("SOURCE_FILE", T.StringType()),
    ]
)

ORDER_LINE_SEPARATOR = ";"

# Reader and writer options of the drop-file format.  White space is part of
# the value (names may carry stray spaces), so it is never trimmed.
DROP_FILE_OPTIONS = {
    "sep": ORDER_LINE_SEPARATOR,
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

# Written files hold a null as an empty field and an empty text as "".  Reading
# with a null marker that never occurs in data keeps the two apart.
DISTINCT_EMPTY_READ_OPTIONS = {"nullValue": "\u0000"}


def read_delimited(
    spark: SparkSession,
    path: str,
    *,
    sep: str = ",",
    schema: T.StructType | str | None = None,
    header: bool = True,
    infer: bool = False,
    **options: str,
) -> DataFrame:
    """Read delimited text files.

    With ``schema`` the columns are bound by position and bad cells become
    null (PERMISSIVE).  Without it every column is text unless ``infer`` asks
    for an extra inference pass, which is best kept for exploration.
    """
    reader = spark.read.option("sep", sep).option("header", str(header).lower()).option("mode", "PERMISSIVE")
    for key, value in options.items():
        reader = reader.option(key, value)
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def write_delimited(df: DataFrame, path: str, *, sep: str = ",", header: bool = True, **options: str) -> None:
    """Write ``df`` as delimited text; fails if ``path`` already exists."""
    writer = df.write.mode("errorifexists").option("sep", sep).option("header", str(header).lower())
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.csv(path)


def read_order_line_files(spark: SparkSession, path: str) -> DataFrame:
    """Every row of the drop files under ``path`` with its parsed ``order_ts``.

    All 26 delivered columns are kept unchanged; ``order_ts`` is ORDERDATE
    read strictly as ``M/d/yyyy H:mm`` (timestamp without time zone), null for
    any other text.
    """
    raw = read_delimited(spark, path, schema=ORDER_LINE_SCHEMA, **DROP_FILE_OPTIONS, **DISTINCT_EMPTY_READ_OPTIONS)
    return with_order_ts(raw)


def with_order_ts(df: DataFrame) -> DataFrame:
    """Add ``order_ts`` parsed from ORDERDATE."""
    return df.withColumn("order_ts", order_timestamp("ORDERDATE"))


def order_line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The drop folder as an unbounded table: new files are read as they arrive."""
    reader = spark.readStream.schema(ORDER_LINE_SCHEMA).option("mode", "PERMISSIVE")
    for key, value in {**DROP_FILE_OPTIONS, **DISTINCT_EMPTY_READ_OPTIONS}.items():
        if key == "sep":
            continue
        reader = reader.option(key, value)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return with_order_ts(reader.csv(path, sep=ORDER_LINE_SEPARATOR))

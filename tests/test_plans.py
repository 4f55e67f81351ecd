"""Plan shapes that keep jobs cheap at scale."""

from pyspark.sql import functions as F

from quarry.operators.upsert import latest_per_key
from quarry.plans import sales
from quarry.sources.text import read_text_lines
from tests.conftest import table_dirs


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_order_amounts_reduces_per_task_before_shuffling(spark, data_root):
    plan = executed(sales.top_order_amounts(sales.order_lines_table(spark, table_dirs(data_root, ("sf0.001",))[0])))
    below_first_exchange = plan[plan.index("Exchange"):]
    assert "MapInPandas" in below_first_exchange and "TakeOrderedAndProject" in plan


def test_text_lines_are_numbered_without_a_window_over_lines(spark, tmp_path):
    (tmp_path / "a.txt").write_text("x\ny\n", encoding="utf-8")
    plan = executed(read_text_lines(spark, str(tmp_path)))
    assert plan.count("Window [") == 1  # the running sum over one row per block


def test_upsert_aggregate_reuses_the_bucket_partitioning(spark, data_root):
    lines = sales.order_lines_table(spark, table_dirs(data_root, ("sf0.001",))[0])
    staged = lines.select("ORDERNUMBER", "ORDERLINENUMBER", "SOURCE_FILE", "STATUS").withColumn(
        "_bucket", F.floor(F.col("ORDERNUMBER") / 1000).cast("int")
    ).withColumn("_part", F.pmod(F.xxhash64("ORDERNUMBER", "ORDERLINENUMBER"), F.lit(16)).cast("int"))
    merged = latest_per_key(staged.repartition("_bucket", "_part"), ["ORDERNUMBER", "ORDERLINENUMBER", "_bucket", "_part"], ["SOURCE_FILE"])
    assert executed(merged).count("Exchange") == 1

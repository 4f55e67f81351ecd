import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quarry.plans import sales, sales_sql
from quarry.sources.delimited import ORDER_LINE_SCHEMA, with_order_ts
from tests.conftest import assert_same_rows, table_dirs

CASES = [
    (sales.best_selling_days, sales_sql.BEST_SELLING_DAYS_SQL),
    (sales.top_order_lines, sales_sql.TOP_ORDER_LINES_SQL),
    (sales.top_order_amounts, sales_sql.TOP_ORDER_AMOUNTS_SQL),
    (sales.monthly_sales_totals, sales_sql.MONTHLY_SALES_TOTALS_SQL),
    (sales.best_day_per_year, sales_sql.BEST_DAY_PER_YEAR_SQL),
    (sales.top_customers, sales_sql.TOP_CUSTOMERS_SQL),
    (sales.productline_yearly_totals, sales_sql.PRODUCTLINE_YEARLY_TOTALS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_reports_match_sql(spark, data_root, job, sql):
    for folder in table_dirs(data_root):
        assert_same_rows(job(sales.order_lines_table(spark, folder)), sql, folder)


def line(order, qty, price, date, status="Shipped", name="Cust", src="drop_000", line_no=1, year=2003):
    values = {f.name: None for f in ORDER_LINE_SCHEMA.fields}
    values.update(
        ORDERNUMBER=order, ORDERLINENUMBER=line_no, QUANTITYORDERED=qty, PRICEEACH=price, ORDERDATE=date,
        STATUS=status, CUSTOMERNAME=name, SOURCE_FILE=src, YEAR_ID=year, PRODUCTLINE="Cars", SALES=0.0,
    )
    return tuple(values[f.name] for f in ORDER_LINE_SCHEMA.fields)


def test_best_days_edge_cases(spark):
    rows = [
        line(1, 10, 10.0, "1/5/2003 0:00"),        # 100.00
        line(2, 5, 20.0, "1/6/2003 13:30"),        # 100.00: tie, later day
        line(3, None, 20.0, "1/7/2003 0:00"),      # day with only a null amount -> total 0
        line(4, 1, 99.99, "2003-01-08"),           # ISO: no day
        line(5, 1, 50.0, "30/1/2003 0:00"),        # d/M order: no day
        line(6, 1, 50.0, "2/30/2003 0:00"),        # impossible date: no day
        line(7, 1, 50.0, None),
        line(1, 10, 10.0, "1/5/2003 0:00"),        # exact repeat counts again
    ]
    df = spark.createDataFrame(rows, ORDER_LINE_SCHEMA)
    got = [tuple(r) for r in sales.best_selling_days(df).collect()]
    assert got == [
        (dt.date(2003, 1, 5), Decimal("200.00"), 1),
        (dt.date(2003, 1, 6), Decimal("100.00"), 2),
        (dt.date(2003, 1, 7), Decimal("0.00"), 3),
    ]


def test_amounts_are_exact_above_32_bits(spark):
    rows = [line(i, 2_000_000_000 // 100, 100.0, "1/1/2004 0:00") for i in range(3)]
    df = spark.createDataFrame(rows, ORDER_LINE_SCHEMA)
    assert sales.best_selling_days(df).first()["total_sales"] == Decimal("6000000000.00")


def test_best_day_per_year_ties_go_to_earlier_day(spark):
    rows = [line(1, 1, 10.0, "3/2/2003 0:00"), line(2, 1, 10.0, "3/1/2003 0:00"), line(3, 1, 5.0, "1/1/2004 0:00")]
    got = {r["year"]: r["day"] for r in sales.best_day_per_year(spark.createDataFrame(rows, ORDER_LINE_SCHEMA)).collect()}
    assert got == {2003: dt.date(2003, 3, 1), 2004: dt.date(2004, 1, 1)}


def test_order_timestamp_is_strict(spark):
    texts = ["2/24/2003 0:00", "12/31/2003 23:59", "02/24/2003 0:00", "24/2/2003 0:00", " 2/24/2003 0:00", "N/A", "", None, "2/24/2003 24:00"]
    df = spark.createDataFrame([(t,) for t in texts], "ORDERDATE string")
    got = [r["order_ts"] for r in with_order_ts(df).collect()]
    assert got[:3] == [dt.datetime(2003, 2, 24), dt.datetime(2003, 12, 31, 23, 59), dt.datetime(2003, 2, 24)]
    assert got[3:] == [None] * 6


def test_top_k_plan_has_no_full_sort_or_python(spark, data_root):
    df = sales.best_selling_days(sales.order_lines_table(spark, table_dirs(data_root)[0]))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    assert "Python" not in plan and "BatchEvalPython" not in plan
    scan = [l for l in plan.splitlines() if "FileScan parquet" in l][0]
    assert "ReadSchema: struct<QUANTITYORDERED:int,PRICEEACH:double,ORDERDATE:string>" in scan


def test_customer_skew_is_combined_before_the_shuffle(spark, data_root):
    df = sales.customer_totals(sales.order_lines_table(spark, table_dirs(data_root)[0]))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "partial_sum" in plan


def test_approximate_reports_are_close(spark, data_root):
    folder = table_dirs(data_root, ("sf0.01",))[0]
    lines = sales.order_lines_table(spark, folder)
    exact = {r[0]: r[1] for r in lines.groupBy("YEAR_ID").agg(F.count_distinct("CUSTOMERNAME")).collect()}
    for r in sales.approx_distinct_customers_per_year(lines).collect():
        assert abs(r["n_customers"] - exact[r["YEAR_ID"]]) <= 0.05 * exact[r["YEAR_ID"]]
    priced = sales.with_day_and_amount(lines).where("amount is not null")
    amounts = {}
    for r in priced.select("YEAR_ID", F.col("amount").cast("double").alias("a")).collect():
        amounts.setdefault(r["YEAR_ID"], []).append(r["a"])
    for r in sales.approx_line_amount_quantiles(lines).collect():
        vals = sorted(amounts[r["YEAR_ID"]])
        n = len(vals)
        for q, v in ((0.5, r["median"]), (0.9, r["p90"])):
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_feed_monitoring_reports_match_sql(spark, data_root):
    from quarry.plans import ingest, ingest_sql

    for folder in table_dirs(data_root):
        lines = sales.order_lines_table(spark, folder)
        assert_same_rows(sales.late_order_lines(lines), sales_sql.LATE_ORDER_LINES_SQL, folder)
        assert_same_rows(ingest.quarantine_summary(lines), ingest_sql.QUARANTINE_SUMMARY_SQL, folder)


def test_top_k_distinct_against_brute_force(spark):
    import random

    from quarry.operators.topk import top_k_distinct

    rng = random.Random(5)
    rows = [(rng.randint(1, 30), rng.choice([100, 250, 999, 5000, 5000, 7])) for _ in range(3000)]
    rows += [(1, 5000)] * 2000  # one pair repeated many times
    df = spark.createDataFrame(rows, "o bigint, cents bigint").repartition(7)
    got = [tuple(r) for r in top_k_distinct(df, [("cents", False), ("o", True)], 10).collect()]
    want = sorted(set(rows), key=lambda r: (-r[1], r[0]))[:10]
    assert got == [(o, c, i + 1) for i, (o, c) in enumerate(want)]

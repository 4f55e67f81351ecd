import datetime as dt

import pytest

from quarry.plans import revenue, revenue_sql
from tests.conftest import assert_same_rows, table_dirs


REVENUE_CASES = [
    (revenue.ledger_year_totals, revenue_sql.LEDGER_YEAR_TOTALS_SQL),
    (lambda e: revenue.period_lookup(e, 2019), revenue_sql.PERIOD_LOOKUP_SQL),
    (revenue.best_period, revenue_sql.BEST_PERIOD_SQL),
    (revenue.best_raw_entry, revenue_sql.BEST_RAW_ENTRY_SQL),
    (revenue.period_totals, revenue_sql.YEARLY_SALES_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", REVENUE_CASES)
def test_revenue_matches_sql(spark, data_root, job, sql):
    for folder in table_dirs(data_root):
        assert_same_rows(job(revenue.revenue_table(spark, folder)), sql, folder)


def test_merging_ledgers_changes_the_best_year(spark):
    schema = "source string, year int, euros int"
    a = spark.createDataFrame([("a", 2017, 1000), ("a", 2018, 1000), ("a", 2019, 50)], schema)
    b = spark.createDataFrame([("b", 2017, 15), ("b", 2019, 75), ("b", None, 5)], schema)
    assert [tuple(r) for r in revenue.best_period(a).collect()] == [(2017, 1000)]
    merged = revenue.merge_ledgers([a, b])
    assert [tuple(r) for r in revenue.best_period(merged).collect()] == [(2017, 1015)]
    assert [tuple(r) for r in revenue.period_lookup(merged, 2019).collect()] == [(2019, 125, 2)]
    assert revenue.period_lookup(merged, 2030).count() == 0


def test_sums_do_not_overflow_32_bits(spark):
    rows = [("a", 2020, 2**31 - 1)] * 3
    df = spark.createDataFrame(rows, "source string, year int, euros int")
    assert revenue.period_totals(df).first()["total_euros"] == 3 * (2**31 - 1)

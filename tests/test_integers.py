import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quarry.plans import integers, integers_sql
from tests.conftest import assert_same_rows, table_dirs


def test_integer_jobs_match_sql(spark, data_root):
    for folder in table_dirs(data_root):
        inputs = spark.read.parquet(f"{folder}/factor_inputs.parquet")
        assert_same_rows(integers.prime_factor_report(inputs), integers_sql.PRIME_FACTOR_REPORT_SQL, folder)
        assert_same_rows(integers.distinct_primes(inputs), integers_sql.DISTINCT_PRIMES_SQL, folder)
        vectors = spark.read.parquet(f"{folder}/int_vectors.parquet")
        assert_same_rows(integers.squared_norms(vectors), integers_sql.SQUARED_NORMS_SQL, folder)


def is_prime(p: int) -> bool:
    return p >= 2 and all(p % d for d in range(2, int(p**0.5) + 1))


def test_edge_values(spark):
    values = [-7, 0, 1, 2, 4, 12, 49, 97, 2**30, 2**31 - 1, 46327 * 46337, None, 12]
    df = spark.createDataFrame([(v,) for v in values], "n int")
    got = {r["n"]: r["factors"] for r in integers.prime_factor_report(df).collect()}
    assert got[-7] == got[0] == got[1] == "1"
    assert got[2] == "2" and got[4] == "2,2" and got[12] == "2,2,3" and got[49] == "7,7"
    assert got[2**30] == ",".join(["2"] * 30)
    assert got[2**31 - 1] == str(2**31 - 1)
    assert got[46327 * 46337] == "46327,46337"
    assert None not in got and len(got) == 11


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(min_value=-10, max_value=2**31 - 1), min_size=1, max_size=40))
def test_factors_are_primes_that_multiply_back(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "n int")
    for r in integers.factor_lists(df).collect():
        if r["n"] < 2:
            assert r["factors"] == [1]
            continue
        prod = 1
        for p in r["factors"]:
            assert is_prime(p)
            prod *= p
        assert prod == r["n"] and r["factors"] == sorted(r["factors"])


def test_squared_norms_edge_cases(spark):
    df = spark.createDataFrame([(1, [1, 2, 3]), (2, []), (3, None), (4, [None, None]), (5, [46340, -46340, None])], "vec_id bigint, vals array<int>")
    got = {r["vec_id"]: (r["sq_norm"], r["n_values"]) for r in integers.squared_norms(df).collect()}
    assert got == {1: (14, 3), 2: (0, 0), 3: (None, None), 4: (0, 0), 5: (2 * 46340**2, 2)}


def test_wide_columns_are_refused(spark):
    with pytest.raises(TypeError, match="32 bits"):
        integers.factor_lists(spark.createDataFrame([(46349 * 46351,)], "n bigint"))


def test_report_writes_every_distinct_prime(spark, data_root, capsys):
    folder = table_dirs(data_root, ("sf0.001",))[0]
    integers.prime_factor_report_job(spark, folder)
    said = capsys.readouterr().out.split()
    written = [r.prime for r in spark.read.parquet(said[-1]).collect()]
    assert len(written) == int(said[0]) > 20
    assert sorted(written) == sorted(r.prime for r in integers.distinct_primes_job(spark, folder).collect())


def test_prime_table_by_brute_force():
    from quarry.functions.numbers import TRIAL_LIMIT, primes_up_to

    primes = primes_up_to(TRIAL_LIMIT)
    assert len(primes) == 4792 and primes[:5] == [2, 3, 5, 7, 11] and primes[-1] == 46337
    assert primes_up_to(100) == [p for p in range(2, 101) if is_prime(p)]
    assert TRIAL_LIMIT ** 2 <= 2**31 - 1 < (TRIAL_LIMIT + 1) ** 2


def test_integer_ranges_are_inclusive(spark):
    df = integers.integer_ranges(spark, [(12, 17), (123, 127), (1234, 1237), (5, 4)])
    assert sorted(r["n"] for r in df.collect()) == [*range(12, 18), *range(123, 128), *range(1234, 1238)]
    report = {r["n"]: r["factors"] for r in integers.prime_factor_report(df).collect()}
    assert report[12] == "2,2,3" and report[127] == "127" and report[1236] == "2,2,3,103"
    assert integers.integer_ranges(spark, []).count() == 0

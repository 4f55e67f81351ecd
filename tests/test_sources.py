"""Readers and writers: text corpora, documents split into lines, delimited files."""

import random
from quarry.sources.delimited import read_delimited, write_delimited
from quarry.sources.text import lines_from_documents, read_text_lines


def test_text_files_keep_line_numbers_across_splits(spark, tmp_path):
    rng = random.Random(3)
    folder = tmp_path / "articles"
    folder.mkdir()
    expected = []
    for d in range(4):
        lines = ["".join(rng.choice("ab (). ") for _ in range(rng.randint(0, 30))) for _ in range(rng.randint(1, 4000))]
        lines[0] = ""
        (folder / f"a{d}.txt").write_text("\n".join(lines) + "\n", encoding="utf-8")
        expected += [(f"a{d}.txt", i + 1, l) for i, l in enumerate(lines)]
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = read_text_lines(spark, str(folder))
        assert spark.read.text(str(folder)).rdd.getNumPartitions() > 4  # files are split across tasks
        assert sorted(tuple(r) for r in got.collect()) == sorted(expected)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_documents_split_into_lines(spark):
    docs = spark.createDataFrame([(1, "a b\n\nc\n"), (2, "one line"), (3, "")], "doc_id bigint, text string")
    got = sorted(tuple(r) for r in lines_from_documents(docs).collect())
    assert got == [(1, 1, "a b"), (1, 2, ""), (1, 3, "c"), (2, 1, "one line"), (3, 1, "")]


def test_delimited_round_trip_with_declared_schema(spark, tmp_path):
    df = spark.createDataFrame([(1, "x;y", 2.5), (2, None, None)], "id int, name string, v double")
    out = str(tmp_path / "out")
    write_delimited(df, out, sep=";")
    back = read_delimited(spark, out, sep=";", schema="id int, name string, v double")
    assert sorted(back.collect()) == sorted(df.collect())
    inferred = read_delimited(spark, out, sep=";", infer=True)
    assert dict(inferred.dtypes)["v"] == "double"
    text_only = read_delimited(spark, out, sep=";")
    assert set(t for _, t in text_only.dtypes) == {"string"}
    bad = spark.createDataFrame([("1", "oops")], "id string, v string")
    bad_out = str(tmp_path / "bad")
    write_delimited(bad, bad_out)
    row = read_delimited(spark, bad_out, schema="id int, v double").first()
    assert row["id"] == 1 and row["v"] is None


def test_command_line_runner(data_root):
    import os
    import subprocess
    import sys

    from tests.conftest import table_dirs

    folder = table_dirs(data_root, ("sf0.001",))[0]
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    out = subprocess.run(
        [sys.executable, "-m", "quarry", "revenue.best_period", folder, "--master", "local[2]"],
        cwd=root, capture_output=True, text=True, timeout=300,
    )
    assert out.returncode == 0, out.stderr[-2000:]
    assert "total_euros" in out.stdout


def test_delimited_writer_refuses_existing_target(spark, tmp_path):
    import pytest

    df = spark.createDataFrame([(1,)], "id int")
    out = str(tmp_path / "once")
    write_delimited(df, out)
    with pytest.raises(Exception):
        write_delimited(df, out)


def test_default_features_leave_out_the_label(spark):
    from quarry.plans.clustering import feature_columns

    df = spark.createDataFrame([(1.0, 2.0, 3.0, "Ok")], "a double, b double, c double, LABEL string")
    assert feature_columns(df) == ["a", "b", "c"]

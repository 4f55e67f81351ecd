"""Ingest and streams: re-runs and restarts give the same tables as one batch run."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from quarry.operators import versions
from quarry.operators.upsert import merge_latest, read_latest_table
from quarry.operators.versions import latest_snapshot
from quarry.plans import ingest, ingest_sql, sales
from quarry.session import checkpoint_root, work_path
from quarry.sources.delimited import DROP_FILE_OPTIONS, order_line_stream
from quarry.streaming.ingest import read_order_status, start_order_line_ingest, start_order_status
from quarry.streaming.leaderboard import read_leaderboard, start_best_selling_days, start_top_order_amounts
from quarry.streaming.runner import run_to_end
from tests.conftest import assert_same_rows, table_dirs


def write_drop_files(spark, folder, out):
    """One semicolon file per SOURCE_FILE value, named after it."""
    lines = sales.order_lines_table(spark, folder)
    parts = out + "-parts"
    lines.withColumn("_f", F.col("SOURCE_FILE")).repartition("_f").write.partitionBy("_f").options(**DROP_FILE_OPTIONS).csv(parts)
    os.makedirs(out)
    files = []
    for d in sorted(os.listdir(parts)):
        if d.startswith("_f="):
            for i, f in enumerate(sorted(x for x in os.listdir(os.path.join(parts, d)) if x.startswith("part-"))):
                target = os.path.join(out, f"{d[3:]}-{i}.csv")
                shutil.copyfile(os.path.join(parts, d, f), target)
                files.append(target)
    return files


def land(files, landing):
    os.makedirs(landing, exist_ok=True)
    for f in files:
        shutil.copyfile(f, os.path.join(landing, os.path.basename(f)))


def test_ingest_is_idempotent_and_matches_sql(spark, data_root, tmp_path):
    for folder in table_dirs(data_root, ("odd", "sf0.001")):
        base = str(tmp_path / os.path.basename(folder))
        files = write_drop_files(spark, folder, base + "-drops")
        landing, clean, quarantine = base + "-landing", base + "-clean", base + "-quarantine"
        land(files[: len(files) // 2], landing)
        ingest.ingest_order_line_files(spark, landing, clean, quarantine, orders_per_bucket=500)
        land(files[len(files) // 2:], landing)
        ingest.ingest_order_line_files(spark, landing, clean, quarantine, orders_per_bucket=500)
        again = ingest.ingest_order_line_files(spark, landing, clean, quarantine, orders_per_bucket=500)
        assert_same_rows(again, ingest_sql.ORDER_LINES_INGEST_SQL, folder)
        one_pass = ingest.current_lines(sales.order_lines_table(spark, folder))
        assert again.exceptAll(one_pass).count() == 0 and one_pass.exceptAll(again).count() == 0
        q = spark.read.parquet(quarantine)
        n_all = sales.order_lines_table(spark, folder).count()
        n_valid = ingest.clean_rows(ingest.with_rejection_reason(sales.order_lines_table(spark, folder))).count()
        assert q.count() == n_all - n_valid
        assert q.where("reason is null").count() == 0


def run_waves(files, landing, start, n_waves=3):
    size = -(-len(files) // n_waves)
    for i in range(0, len(files), size):
        land(files[i:i + size], landing)
        run_to_end(start(landing), 300)


def test_streams_end_equal_to_batch(spark, data_root, tmp_path):
    folder = table_dirs(data_root, ("odd",))[0]
    base = str(tmp_path)
    files = write_drop_files(spark, folder, base + "/drops")
    lines = sales.order_lines_table(spark, folder)

    out, ckpt = base + "/best", base + "/best-ckpt"
    run_waves(files, base + "/land1", lambda l: start_best_selling_days(order_line_stream(spark, l, 2), out, ckpt, show_each_batch=True))
    assert sorted(read_leaderboard(spark, out).collect()) == sorted(sales.best_selling_days(lines).collect())

    out, ckpt = base + "/top", base + "/top-ckpt"
    run_waves(files, base + "/land2", lambda l: start_top_order_amounts(order_line_stream(spark, l, 2), out, ckpt))
    assert sorted(latest_snapshot(spark, out).select("ORDERNUMBER", "amount", "rank").collect()) == sorted(sales.top_order_amounts(lines).collect())

    clean, quarantine, ckpt = base + "/clean", base + "/quarantine", base + "/ingest-ckpt"
    run_waves(files, base + "/land3", lambda l: start_order_line_ingest(order_line_stream(spark, l, 2), clean, quarantine, ckpt, orders_per_bucket=500, name="t_ingest"))
    got = ingest.read_clean_table(spark, clean)
    want = ingest.current_lines(lines)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


ROW = "k bigint, v string, src string"


def merge(spark, path, rows, **options):
    return merge_latest(spark.createDataFrame(rows, ROW), path, ["k"], ["src"], bucket=F.floor(F.col("k") / 10), **options)


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_merge_rewrites_only_touched_buckets(spark, tmp_path):
    path = str(tmp_path / "table")
    first = merge(spark, path, [(1, "a", "f1"), (2, "b", "f1"), (15, "c", "f1")])
    second = merge(spark, path, [(2, "b2", "f2"), (3, "d", "f2"), (2, "old", "f0")])
    assert second.parts["1"] == first.parts["1"] and second.parts["0"] != first.parts["0"]
    assert rows_of(read_latest_table(spark, path)) == [(1, "a", "f1"), (2, "b2", "f2"), (3, "d", "f2"), (15, "c", "f1")]
    assert rows_of(read_latest_table(spark, path, 1)) == [(1, "a", "f1"), (2, "b", "f1"), (15, "c", "f1")]
    assert merge(spark, path, []) == second


def test_a_merge_stopped_before_publishing_changes_nothing(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "table")
    merge(spark, path, [(1, "a", "f1")])
    with monkeypatch.context() as patch:
        patch.setattr("quarry.operators.upsert.publish", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            merge(spark, path, [(1, "b", "f2"), (2, "c", "f2")])
    assert rows_of(read_latest_table(spark, path)) == [(1, "a", "f1")]
    merge(spark, path, [(1, "b", "f2"), (2, "c", "f2")])
    assert rows_of(read_latest_table(spark, path)) == [(1, "b", "f2"), (2, "c", "f2")]


def test_fifty_batches_leave_no_more_files_than_a_few(spark, tmp_path):
    path, sizes = str(tmp_path / "table"), []
    for batch in range(50):
        merge(spark, path, [(batch % 7, str(batch), f"f{batch:02}")], keep=2)
        sizes.append(sum(len(files) for _, _, files in os.walk(path)))
    assert max(sizes[10:]) == max(sizes[10:20])
    assert len(read_latest_table(spark, path).inputFiles()) <= 7 and len(versions.version_numbers(spark, path)) == 3
    assert [r[1] for r in rows_of(read_latest_table(spark, path))] == ["49", "43", "44", "45", "46", "47", "48"]


def test_versions_of_other_runs_are_left_alone(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "table")
    merge(spark, path, [(1, "a", "f1")])
    monkeypatch.setattr(versions, "_made", set())
    for i in range(3):
        merge(spark, path, [(1, str(i), f"g{i}")], keep=0)
    assert versions.version_numbers(spark, path) == [1, 4]
    assert rows_of(read_latest_table(spark, path, 1)) == [(1, "a", "f1")]


def test_loads_report_what_they_changed_and_go_on_after_a_stop(spark, data_root, monkeypatch):
    for folder in table_dirs(data_root, ("odd", "sf0.001")):
        lines, clean, quarantine = sales.order_lines_table(spark, folder), work_path(spark, "clean"), work_path(spark, "quarantine")
        publish, calls = versions.publish, []
        with monkeypatch.context() as patch:
            patch.setattr("quarry.operators.upsert.publish", lambda *args: publish(*args) if calls.append(1) or len(calls) < 4 else 1 / 0)
            with pytest.raises(ZeroDivisionError):
                ingest.load_in_versions(lines, clean, quarantine)
        assert versions.version_numbers(spark, clean) == [1, 2, 3]
        assert_same_rows(ingest.load_in_versions(lines, clean, quarantine), ingest_sql.ORDER_TABLE_VERSIONS_SQL, folder)
        assert len(versions.version_numbers(spark, clean)) == len(ingest.file_groups(lines, 10))
        assert spark.read.parquet(quarantine).count() == lines.count() - ingest.clean_rows(ingest.with_rejection_reason(lines)).count()


def test_live_status_follows_lines_from_one_status_to_another(spark, data_root, tmp_path):
    folder = table_dirs(data_root, ("odd",))[0]
    files = write_drop_files(spark, folder, str(tmp_path / "drops"))
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    run_waves(files, str(tmp_path / "landing"), lambda l: start_order_status(order_line_stream(spark, l, 2), out, ckpt, orders_per_bucket=500))
    assert_same_rows(read_order_status(spark, out), ingest_sql.LIVE_ORDER_STATUS_SQL, folder)


def test_rejected_rows_of_a_file_in_two_batches_are_all_kept(spark, data_root):
    lines = spark.read.parquet(f"{table_dirs(data_root, ('sf0.001',))[0]}/order_lines.parquet").limit(200)
    lines = lines.withColumn("SOURCE_FILE", F.lit("one.csv")).withColumn("QUANTITYORDERED", F.lit(0)).checkpoint()
    clean, quarantine = work_path(spark, "clean"), work_path(spark, "quarantine")
    parts = lines.where("ORDERLINENUMBER % 2 = 0"), lines.where("ORDERLINENUMBER % 2 = 1")
    for number in (0, 1, 1):  # the second batch is replayed
        ingest.ingest_batch(parts[number], clean, quarantine, batch=str(number))
    assert spark.read.parquet(quarantine).count() == parts[0].count() + parts[1].count() > 0


def test_quarantine_holds_a_batch_in_one_folder_and_replaces_only_files_that_come_again(spark, data_root):
    lines = spark.read.parquet(f"{table_dirs(data_root, ('sf0.001',))[0]}/order_lines.parquet").limit(300)
    number = F.pmod(F.xxhash64("ORDERNUMBER", "ORDERLINENUMBER"), F.lit(30))
    lines = lines.withColumn("SOURCE_FILE", F.format_string("made-up-%02d", number)).withColumn("QUANTITYORDERED", F.lit(0)).checkpoint()
    clean, quarantine = work_path(spark, "clean"), work_path(spark, "quarantine")
    ingest.ingest_batch(lines, clean, quarantine, batch="day/1")
    ingest.ingest_batch(lines.where("SOURCE_FILE < 'made-up-10'").withColumn("STATUS", F.lit("again")), clean, quarantine, batch="day/1")
    kept = spark.read.parquet(quarantine)
    assert len([name for name in versions.folder_names(spark, quarantine) if "=" in name]) == 1
    assert sorted(r[0] for r in kept.select("SOURCE_FILE").collect()) == sorted(r[0] for r in lines.select("SOURCE_FILE").collect())
    assert kept.where("(STATUS = 'again') != (SOURCE_FILE < 'made-up-10')").count() == 0


def test_a_batch_computes_its_rows_once_for_both_tables(spark, data_root):
    lines = spark.read.parquet(f"{table_dirs(data_root, ('odd',))[0]}/order_lines.parquet").limit(300).checkpoint()
    clean, quarantine, computed = work_path(spark, "clean"), work_path(spark, "quarantine"), spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(date):
        computed.add(1)
        return date

    for times in (1, 2):  # the second batch finds a clean table and its own rejected rows
        ingest.ingest_batch(lines.withColumn("ORDERDATE", counted("ORDERDATE")), clean, quarantine, batch="a")
        assert computed.value == times * lines.count()
    rejected = ingest.with_rejection_reason(lines).where("reason is not null")
    kept = spark.read.parquet(quarantine).select(*rejected.columns)
    assert rejected.count() > 0 and kept.exceptAll(rejected).count() == 0 and rejected.exceptAll(kept).count() == 0
    current, want = ingest.read_clean_table(spark, clean), ingest.current_lines(lines)
    assert current.exceptAll(want).count() == 0 and want.exceptAll(current).count() == 0


def test_a_batch_is_stored_once_also_when_the_clean_table_exists(spark, data_root):
    lines = spark.read.parquet(f"{table_dirs(data_root, ('odd',))[0]}/order_lines.parquet").limit(300).checkpoint()
    clean, quarantine = work_path(spark, "clean"), work_path(spark, "quarantine")
    checkpoints = lambda: [name for name in versions.folder_names(spark, checkpoint_root(spark)) if name.startswith("rdd-")]
    for batch in ("a", "b"):
        earlier = len(checkpoints())
        ingest.ingest_batch(lines, clean, quarantine, batch=batch)
        assert len(checkpoints()) == earlier + 1
    current, want = ingest.read_clean_table(spark, clean), ingest.current_lines(lines)
    assert current.exceptAll(want).count() == 0 and want.exceptAll(current).count() == 0

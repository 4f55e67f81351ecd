"""Drop files written with the format's options read back unchanged."""

import os

from quarry.sources.delimited import DROP_FILE_OPTIONS, ORDER_LINE_SCHEMA, read_order_line_files
from quarry.plans import sales
from tests.conftest import table_dirs


def test_round_trip_keeps_every_cell(spark, data_root, tmp_path):
    for folder in table_dirs(data_root, ("sf0.001", "odd")):
        lines = sales.order_lines_table(spark, folder)
        out = str(tmp_path / os.path.basename(folder))
        lines.write.options(**DROP_FILE_OPTIONS).csv(out)
        back = read_order_line_files(spark, out)
        assert back.columns == [f.name for f in ORDER_LINE_SCHEMA.fields] + ["order_ts"]
        assert back.drop("order_ts").exceptAll(lines).count() == 0
        assert lines.exceptAll(back.drop("order_ts")).count() == 0


def test_quoted_separator_quotes_and_spaces(spark, tmp_path):
    # Made-up customer names and addresses for the test.
    path = tmp_path / "drop_001.csv"
    header = ";".join(f.name for f in ORDER_LINE_SCHEMA.fields)
    cells = ["10100", "30", "95.7", "3", "2871.0", "2/24/2003 0:00", "Shipped", "1", "2", "2003", "Cars", "95",
             "S10_1678", '" Land of Toys ""Inc."" "', '"2125557818"', '"897 Long Airport Avenue; Suite 2"', "",
             "NYC", "NY", "10022", "USA", "NA", "Yu", "Kwai", "Small", "drop_001"]
    path.write_text(header + "\n" + ";".join(cells) + "\n", encoding="utf-8")
    row = read_order_line_files(spark, str(tmp_path)).first()
    assert row["CUSTOMERNAME"] == ' Land of Toys "Inc." '
    assert row["ADDRESSLINE1"] == "897 Long Airport Avenue; Suite 2"
    assert row["ADDRESSLINE2"] is None
    assert row["TERRITORY"] == "NA"
    assert row["SOURCE_FILE"] == "drop_001"


def test_empty_text_and_null_stay_apart(spark, tmp_path):
    rows = [tuple(("" if f.name == "ADDRESSLINE2" else None) if i == 0 else None for f in ORDER_LINE_SCHEMA.fields) for i in range(2)]
    df = spark.createDataFrame(rows, ORDER_LINE_SCHEMA)
    out = str(tmp_path / "drops")
    df.write.options(**DROP_FILE_OPTIONS).csv(out)
    got = sorted((r["ADDRESSLINE2"] is None, r["ADDRESSLINE2"]) for r in read_order_line_files(spark, out).collect())
    assert got == [(False, ""), (True, None)]

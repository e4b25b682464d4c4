"""CSV reading with quoted text, and the small relational steps."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from tests.conftest import data_dir
from textlab.operators import basic
from textlab.sources import tables
from textlab.sources.csv_files import csv_scan, read_csv, write_csv


def test_csv_scan_quoting(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(folder, "f.csv"), "w", encoding="utf-8") as f:
        f.write('id,votes,title\n1,150,"x ""q"" y"\n2,200,"line one\nline, two"\n')
    df = csv_scan(spark, folder)
    assert [t.simpleString() for t in (f.dataType for f in df.schema.fields)] == ["int", "int", "string"]
    assert sorted(map(tuple, df.collect())) == [(1, 150, 'x "q" y'), (2, 200, "line one\nline, two")]


def test_csv_round_trip_of_the_dump(spark):
    name = "odd" if os.path.isdir(data_dir("odd")) else "sf0.01"
    posts = tables.petition_posts(spark, data_dir(name))
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/csv"
    (posts.write.option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False)
          .option("ignoreTrailingWhiteSpace", False).csv(folder))
    back = csv_scan(spark, folder, posts.schema)
    # Empty text reads back as null; everything else, line breaks and quotes included, is kept.
    expected = posts.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) if t == "string" else F.col(c)
                              for c, t in posts.dtypes])
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0


def test_basic_steps(spark):
    df = spark.createDataFrame([(3, 1.0), (1, 2.0), (2, 6.0)], "k long, v double")
    assert [r.k for r in basic.preview(df, "k", 2).collect()] == [1, 2]
    assert basic.row_count(df).first().rows == 3
    assert df.select(basic.global_mean(df, "v").alias("m")).first().m == 3.0
    arr = spark.createDataFrame([(1, ["a", "b", "a"])], "k long, t array<string>")
    assert [r.token for r in basic.explode_tokens(arr, "k", "t").orderBy("pos").collect()] == ["a", "b", "a"]
    preds = spark.createDataFrame([(1, 1)], "k long, p int")
    assert basic.attach_predictions(df, preds, "k").filter(F.col("p").isNull()).count() == 2


def test_csv_dump_reads_back_exactly(spark):
    from textlab.plans.posts import petition_csv_scan
    for tables in ("sf0.001", "odd"):
        rows = petition_csv_scan(spark, data_dir(tables)).select("csv_rows", "table_rows").collect()
        assert rows and all(r.csv_rows == r.table_rows for r in rows)


def test_csv_keeps_nulls_blanks_and_line_breaks(spark, tmp_path):
    # Made-up fields that CSV files often damage.
    values = [None, "", " ", '"', '""', "a,b", "x\\", '\\"', "one\r\ntwo", "\r", "\n", " padded ", "null"]
    df = spark.createDataFrame([(i, v, v) for i, v in enumerate(values)], "n long, a string, b string")
    write_csv(df, str(tmp_path / "dump"))
    back = sorted(tuple(r) for r in read_csv(spark, str(tmp_path / "dump"), df.schema).collect())
    assert back == [(i, v, v) for i, v in enumerate(values)]

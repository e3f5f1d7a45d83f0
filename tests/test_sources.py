"""Raw text sources: round trips through text files, and malformed lines."""

from __future__ import annotations

import random

import pytest

from conftest import rows_of
from quarry.sources.sinks import write_row_text
from quarry.sources import delimited
from quarry.sources.sinks import write_row_text
from quarry.sources.papers import scan_records


@pytest.fixture
def small_splits(spark):
    """Files are read in pieces of a few hundred bytes."""
    before = {key: spark.conf.get(key) for key in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    spark.conf.set("spark.sql.files.openCostInBytes", "10")
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def test_numbers_are_written_in_digits(spark):
    lines = spark.createDataFrame([("1 2 3d",), ("1 2 4f",), ("1 2 1.5E3",), ("1 2 .5",), ("1 2 0x1",), ("1 2 NaN",)], "line string")
    assert rows_of(delimited.parse_play_lines(lines)) == [(1, 2, 0.5), (1, 2, 1500.0)]


def test_malformed_lines(spark):
    lines = spark.createDataFrame([("1 2",), ("x 2",), ("3",), (" 4   5 ",)], "line string")
    assert rows_of(delimited.parse_edge_lines(lines)) == [(1, 2), (4, 5)]
    with pytest.raises(ValueError):
        delimited.parse_edge_lines(lines, strict=True)


def test_plays_aliases_ratings(spark):
    plays = spark.createDataFrame([("1 10 4",), ("1 11",)], "line string")
    assert rows_of(delimited.parse_play_lines(plays)) == [(1, 10, 4.0)]
    aliases = spark.createDataFrame([("11\t10",), ("13",), ("0\t0",)], "line string")
    assert rows_of(delimited.parse_alias_lines(aliases)) == sorted([(11, 10), (13, None), (0, 0)], key=repr)
    ratings = spark.createDataFrame([("1,10,4.5",), ("2\t10\t3\t99",), ("# comment",)], "line string")
    assert rows_of(delimited.parse_rating_lines(ratings)) == [(1, 10, 4.5, None), (2, 10, 3.0, 99)]


def test_numbers_are_written_without_exponents(spark, tmp_path):
    values = [4.4350814946224635e-4, 1.0e-5, -2.5e-7, 12345678.0, 1.25e9, 1.2345678901e7, 0.5, -3.0, 0.0]
    rows = spark.createDataFrame([(n, v) for n, v in enumerate(values)], "n long, v double").coalesce(1)
    lines = [r.value for r in write_row_text(rows, ["n", "v"], "tuple", str(tmp_path / "out")).collect()]
    written = [line.strip("()").split(",")[1] for line in sorted(lines)]
    assert written == ["0.00044350814946224635", "0.00001", "-0.00000025", "12345678.0", "1250000000.0", "12345678.901", "0.5", "-3.0", "0.0"]


def test_unfinished_load_is_never_read(spark, tmp_path):
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    from quarry.sources.versioned import LOAD_COL, append_load, read_latest

    table = str(tmp_path / "t")
    schema = T.StructType([T.StructField("v", T.LongType()), T.StructField("k", T.StringType())])
    first = spark.createDataFrame([(1, "a"), (2, "b")], schema)
    append_load(first, table, "k")
    # A later load of key "a" whose write finished but whose marker was never recorded, as after a stop.
    stopped = spark.createDataFrame([(9, "a")], schema).withColumn(LOAD_COL, F.lit("99999999999999999999-stopped"))
    stopped.write.mode("append").partitionBy("k", LOAD_COL).parquet(table)
    assert rows_of(read_latest(spark, table, "k", schema)) == [(1, "a"), (2, "b")]
    append_load(spark.createDataFrame([(3, "a")], schema), table, "k")
    assert rows_of(read_latest(spark, table, "k", schema)) == [(2, "b"), (3, "a")]

"""Access log: parsing, rejects and the latest requests per address."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import assert_same, duck, rows_of
from quarry.plans import access as plan
from quarry.sources import access_log as src


def lines_df(spark, lines):
    return spark.createDataFrame(
        [("a.log", i + 1, line) for i, line in enumerate(lines)], "file_name string, line_no long, line string"
    )


def req(ip, when):
    """A made-up access-log line for the tests (private addresses only)."""
    return f'{ip} - - [{when}] "GET / HTTP/1.1" 200 12'


def test_latest_three_by_instant_with_duplicates(spark):
    lines = [
        req("10.0.0.1", "30/Jan/2020:12:00:00 -0800"),
        req("10.0.0.1", "31/Jan/2020:23:00:00 -0800"),
        req("10.0.0.1", "01/Feb/2020:01:00:00 +0000"),
        req("10.0.0.1", "01/Feb/2020:01:00:00 +0000"),
    ]
    got = rows_of(plan.latest_of(src.scan_access_log(lines_df(spark, lines))))
    assert [(r[1], r[3]) for r in got] == [
        (1, "31/Jan/2020:23:00:00 -0800"),
        (2, "01/Feb/2020:01:00:00 +0000"),
        (3, "01/Feb/2020:01:00:00 +0000"),
    ]
    assert got[0][2] == dt.datetime(2020, 2, 1, 7, 0, 0)


def test_rejects_partition_the_input(spark):
    lines = [
        req("10.0.0.1", "07/Aug/2019:08:17:03 -0700"),
        req("10.0.0.1", "07/aug/2019:08:17:03 -0700"),  # month not in its English form
        req("10.0.0.1", "31/Feb/2019:08:17:03 -0700"),  # no such day
        req("10.0.0.1", "07/Aug/2019:24:17:03 -0700"),  # no such hour
        '10.0.0.2 - - 07/Aug/2019:08:17:03 -0700 "GET / HTTP/1.1" 200 1',  # no brackets
        "10.0.0.3 - - [07/Aug/2019:08:17",  # cut short
    ]
    df = lines_df(spark, lines)
    assert [r.line_no for r in src.scan_access_log(df).collect()] == [1]
    assert sorted(r.line_no for r in src.access_log_rejects(df).collect()) == [2, 3, 4, 5, 6]


def test_addresses_compare_as_text(spark):
    lines = [req("10.167.0.1", "07/Aug/2019:08:17:03 -0700"), req("10.17.0.1", "07/Aug/2019:08:17:03 -0700")]
    got = rows_of(plan.latest_of(src.scan_access_log(lines_df(spark, lines))))
    assert [r[0] for r in got] == ["10.167.0.1", "10.17.0.1"]


@pytest.mark.parametrize(
    "query,sql",
    [
        (plan.scan_access_log, plan.SCAN_ACCESS_LOG_SQL),
        (plan.access_log_rejects, plan.ACCESS_LOG_REJECTS_SQL),
        (plan.latest_accesses, plan.LATEST_ACCESSES_SQL),
        (plan.access_latest_text, plan.ACCESS_LATEST_TEXT_SQL),
        (plan.access_latest_visits_job, plan.LATEST_ACCESSES_SQL),
    ],
)
def test_against_sql(spark, sf_dir, query, sql):
    assert_same(query(spark, sf_dir), duck(sf_dir), sql)


def test_text_output_is_ordered(spark, sf_dir):
    rows = plan.access_latest_text(spark, sf_dir).orderBy("seq").collect()
    assert [r.seq for r in rows] == list(range(1, len(rows) + 1))
    keys = [r.value.split("\t")[0].encode() for r in rows]
    assert keys == sorted(keys)


def test_numbered_rows_come_out_in_order(spark, tmp_path):
    from quarry.operators.grouping import number_rows
    from quarry.sources.sinks import write_lines

    df = spark.range(5000).selectExpr("CAST((id * 7919) % 5000 AS STRING) AS value", "id").repartition(7)
    numbered = number_rows(df, ["id"], "seq")
    assert [r.seq for r in numbered.collect()] == list(range(1, 5001))
    write_lines(numbered.select("value"), str(tmp_path / "out"))
    files = sorted(p for p in (tmp_path / "out").iterdir() if p.name.startswith("part-"))
    written = [line for f in files for line in f.read_text().splitlines()]
    assert written == [str((i * 7919) % 5000) for i in range(5000)]

"""Flights: scanning, the validity rule, route counts and the mode per carrier and origin."""

from __future__ import annotations

import pytest

from conftest import assert_same, duck, rows_of
from quarry.operators.grouping import most_frequent
from quarry.plans import flights as plan
from quarry.sources import flights as src


def lines_df(spark, lines):
    return spark.createDataFrame(
        [("f.csv", i + 1, line) for i, line in enumerate(lines)], "file_name string, line_no long, line string"
    )


def flight_line(carrier, origin, dest, tail="N1"):
    """A made-up 19-field export line for the tests."""
    fields = ["2019", "7", "1", "1", "1", "1", "1", "1", carrier, "1", tail, "1", "1", "1", "1", "1", origin, dest, "1"]
    return ",".join(fields)


def test_small_case_tie_and_na_origin(spark):
    rows = (
        [flight_line("XA", "AAA", "CCC")] * 2
        + [flight_line("XA", "AAA", "BBB")] * 2
        + [flight_line("XA", "AAA", "NA")] * 3
        + [flight_line("XA", "NA", "BBB"), flight_line("NA", "AAA", "BBB"), flight_line("XA", " ", "BBB")]
        + [flight_line("UniqueCarrier", "Origin", "Dest")]
    )
    got = rows_of(most_frequent(plan.route_counts_of(lines_df(spark, rows)), plan.GROUP_KEYS, "dest"))
    assert got == [("XA", "AAA", "BBB", 2), ("XA", "NA", "BBB", 1)]


def test_short_lines_and_trailing_empty_field(spark):
    short = ",".join(["x"] * 17)
    trailing = ",".join(["x"] * 8 + ["C"] + ["x"] * 7 + ["O", ""])  # exactly 18 fields, last one empty
    got = rows_of(src.scan_flights(lines_df(spark, [short, trailing])))
    assert got == [("f.csv", 2, "C", "O", "")]


def test_empty_strings_and_case_pass(spark):
    rows = [flight_line("", "aaa", ""), flight_line("xa", "AAA ", "bbb")]
    got = rows_of(src.filter_valid_flights(src.scan_flights(lines_df(spark, rows))))
    assert [r[2:] for r in got] == [("", "aaa", ""), ("xa", "AAA ", "bbb")]


@pytest.mark.parametrize(
    "query,sql",
    [
        (plan.scan_flights, plan.SCAN_FLIGHTS_SQL),
        (plan.filter_valid_flights, plan.FILTER_VALID_FLIGHTS_SQL),
        (plan.route_counts, plan.ROUTE_COUNTS_SQL),
        (plan.most_frequent_dest, plan.MOST_FREQUENT_DEST_SQL),
        (plan.sort_within_groups_query, plan.SORT_WITHIN_GROUPS_SQL),
        (plan.busiest_routes, plan.BUSIEST_ROUTES_SQL),
        (plan.sink_key_value_text, plan.SINK_KEY_VALUE_TEXT_SQL),
        (plan.route_top_destination_job, plan.MOST_FREQUENT_DEST_SQL),
        (plan.flight_files_ingest, plan.FLIGHT_FILES_INGEST_SQL),
        (plan.carrier_monthly_flights, plan.CARRIER_MONTHLY_FLIGHTS_SQL),
    ],
)
def test_against_sql(spark, sf_dir, query, sql):
    assert_same(query(spark, sf_dir), duck(sf_dir), sql)


def test_sort_within_groups_order(spark, sf_dir):
    rows = plan.sort_within_groups_query(spark, sf_dir).collect()
    keys = [(r.carrier, r.origin, r.dest) for r in rows]
    assert keys == sorted(keys, key=lambda k: tuple(s.encode() for s in k))
    for prev, cur in zip(rows, rows[1:]):
        same_group = (prev.carrier, prev.origin) == (cur.carrier, cur.origin)
        assert cur.pos == (prev.pos + 1 if same_group else 1)


def test_sink_refuses_existing_folder(spark, tmp_path):
    df = spark.createDataFrame([("XA", "AAA", "BBB", 2)], "carrier string, origin string, dest string, n long")
    target = str(tmp_path / "out")
    from quarry.sources.sinks import write_key_value_text

    assert [r.value for r in write_key_value_text(df, ["carrier", "origin"], ["dest", "n"], target).collect()] == [
        "XA AAA\tBBB 2"
    ]
    with pytest.raises(Exception):
        write_key_value_text(df, ["carrier", "origin"], ["dest", "n"], target)


def test_ingest_is_idempotent_and_incremental(spark, tmp_path):
    first = lines_df(spark, [flight_line("XA", "AAA", "BBB"), "Year,Month", flight_line("XA", "AAA", "NA")])
    second = spark.createDataFrame(
        [("g.csv", 1, flight_line("XB", "CCC", "DDD")), ("g.csv", 1, flight_line("XB", "CCC", "DDD"))],
        "file_name string, line_no long, line string",
    )
    table, rejects = str(tmp_path / "t"), str(tmp_path / "r")
    assert plan.ingest_flight_files(first, table, rejects).new_files == ["f.csv"]
    assert plan.ingest_flight_files(first, table, rejects).new_files == []
    assert plan.ingest_flight_files(first.union(second), table, rejects).new_files == ["g.csv"]
    plan.ingest_flight_files(first, table, rejects, reload=True)
    got = rows_of(plan.read_flights_table(spark, table))
    assert got == [("f.csv", 1, 2019, 7, "XA", "AAA", "BBB"), ("g.csv", 1, 2019, 7, "XB", "CCC", "DDD")]
    reasons = sorted((r.line_no, r.reason) for r in plan.read_rejects_table(spark, rejects).collect())
    assert reasons == [(2, "short_line"), (3, "missing_value")]


def test_file_without_valid_lines_is_loaded_once(spark, tmp_path):
    lines = lines_df(spark, ["Year,Month", flight_line("XA", "AAA", "NA")])
    table, rejects = str(tmp_path / "t"), str(tmp_path / "r")
    assert plan.ingest_flight_files(lines, table, rejects).new_files == ["f.csv"]
    assert plan.ingest_flight_files(lines, table, rejects).new_files == []
    assert plan.read_flights_table(spark, table).count() == 0
    assert plan.read_rejects_table(spark, rejects).count() == 2

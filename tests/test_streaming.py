"""Streaming jobs: incremental files, restarts from the checkpoint, replayed batches."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import assert_same, duck, rows_of
from quarry.plans import access as access_plan
from quarry.plans import flights as flight_plan
from quarry.plans import streams
from quarry.streaming import access as access_stream
from quarry.streaming import flights as flight_stream


def land(spark, table, names, landing):
    """Copy the rows of some source files into one Parquet file each under ``landing``."""
    for name in names:
        table.where(F.col("file_name") == name).coalesce(1).write.mode("append").parquet(landing)


def test_route_counts_resume_and_replay(spark, sf_dir, tmp_path):
    table = spark.read.parquet(f"{sf_dir}/flight_lines.parquet")
    names = sorted(r[0] for r in table.select("file_name").distinct().collect())
    landing, ck, sink = str(tmp_path / "in"), str(tmp_path / "ck"), str(tmp_path / "out")
    land(spark, table, names[:5], landing)
    lines = lambda: flight_stream.read_line_stream(spark, landing, max_files_per_trigger=2)
    flight_stream.start_route_counts(lines(), ck, sink).awaitTermination()
    partial = rows_of(flight_stream.current_route_counts(spark, sink))
    assert partial == rows_of(flight_plan.route_counts_of(table.where(F.col("file_name").isin(names[:5]))))
    land(spark, table, names[5:], landing)
    flight_stream.start_route_counts(lines(), ck, sink).awaitTermination()
    want = rows_of(flight_plan.route_counts_of(table))
    assert rows_of(flight_stream.current_route_counts(spark, sink)) == want
    # A replayed micro-batch writes the same totals again and changes nothing.
    spark.read.parquet(sink).where("batch_id = 0").write.mode("append").parquet(sink)
    assert rows_of(flight_stream.current_route_counts(spark, sink)) == want


def test_stream_queries_match_batch(spark, sf_dir):
    assert_same(streams.route_counts_stream(spark, sf_dir), duck(sf_dir), flight_plan.ROUTE_COUNTS_SQL)
    assert_same(streams.most_frequent_dest_stream(spark, sf_dir), duck(sf_dir), flight_plan.MOST_FREQUENT_DEST_SQL)
    assert_same(streams.latest_accesses_stream(spark, sf_dir), duck(sf_dir), access_plan.LATEST_ACCESSES_SQL)


def test_stream_queries_read_table_folders_and_resume(spark, sf_dir, tmp_path):
    flights = spark.read.parquet(f"{sf_dir}/flight_lines.parquet")
    accesses = spark.read.parquet(f"{sf_dir}/access_lines.parquet")
    flights.repartition(3).write.parquet(str(tmp_path / "flight_lines.parquet"))
    accesses.repartition(3).write.parquet(str(tmp_path / "access_lines.parquet"))
    state = str(tmp_path / "state")
    want = rows_of(flight_plan.route_counts_of(flights))
    assert rows_of(streams.route_counts_stream(spark, str(tmp_path), state)) == want
    assert_same(streams.latest_accesses_stream(spark, str(tmp_path)), duck(sf_dir), access_plan.LATEST_ACCESSES_SQL)
    # New files are counted on top of the kept totals.
    flights.limit(500).write.mode("append").parquet(str(tmp_path / "flight_lines.parquet"))
    both = rows_of(flight_plan.route_counts_of(spark.read.parquet(str(tmp_path / "flight_lines.parquet"))))
    assert rows_of(streams.route_counts_stream(spark, str(tmp_path), state)) == both


def test_latest_accesses_stream_with_late_files_and_restart(spark, sf_dir, tmp_path):
    table = spark.read.parquet(f"{sf_dir}/access_lines.parquet")
    names = sorted(r[0] for r in table.select("file_name").distinct().collect())
    landing, ck = str(tmp_path / "in"), str(tmp_path / "ck")
    sink, rejects = str(tmp_path / "latest"), str(tmp_path / "rejects")
    # Newest files land first, so older lines arrive late.
    land(spark, table, list(reversed(names))[:10], landing)
    lines = lambda: flight_stream.read_line_stream(spark, landing, max_files_per_trigger=3)
    for q in access_stream.start_latest_accesses(lines(), ck, sink, rejects):
        q.awaitTermination()
    land(spark, table, list(reversed(names))[10:], landing)
    for q in access_stream.start_latest_accesses(lines(), ck, sink, rejects):
        q.awaitTermination()
    want = rows_of(access_plan.latest_of(access_plan.src.scan_access_log(table)))
    assert rows_of(access_stream.current_latest_accesses(spark, sink)) == want
    assert spark.read.parquet(rejects).count() == access_plan.src.access_log_rejects(table).count()


def test_latest_accesses_count_copies_once_for_each_line_and_replays_not_at_all(spark, tmp_path):
    # Made up for the test: equal requests, equal instants written in two ways, a late line and unreadable ones.
    times = ["02/Jan/2024:10:00:00 +0000"] * 2 + ["02/Jan/2024:11:00:00 +0100", "01/Jan/2024:09:00:00 +0000", "no time"]
    lines = [(f"10.0.0.{host} - - [{time}] x", file) for file in "ab" for host in (1, 2) for time in times[: 2 * host + 1]]
    lines += [("10.0.0.3 - - [01/Jan/1500:00:00:00 +0000]", "b"), ("", "a"), (None, "b")]
    table = spark.createDataFrame([(file, n, line) for n, (line, file) in enumerate(lines)], flight_stream.LINE_SCHEMA)
    landing = str(tmp_path / "in")
    land(spark, table, "ab", landing)
    for k in (3, 5):
        ck, sink, rejects = (str(tmp_path / f"{name}{k}") for name in ("ck", "latest", "rejects"))
        source = flight_stream.read_line_stream(spark, landing, max_files_per_trigger=1)
        queries = access_stream.start_latest_accesses(source, ck, sink, rejects, k)
        for q in queries:
            q.awaitTermination()
        # No address needs a state of its own, nor a call of Python.
        assert queries[0].lastProgress["stateOperators"] == []
        want = rows_of(access_plan.latest_of(access_plan.src.scan_access_log(table), k))
        assert rows_of(access_stream.current_latest_accesses(spark, sink)) == want
        spark.read.parquet(f"{sink}/batches").where("batch_id = 0").write.mode("append").parquet(f"{sink}/batches")
        assert rows_of(access_stream.current_latest_accesses(spark, sink)) == want

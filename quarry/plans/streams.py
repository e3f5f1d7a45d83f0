"""Streaming jobs run over a data folder: every landed file is processed, then the current answer returned.

Each takes an optional state folder. Called again with the same one, a job goes on
where it stopped and reads only files that are new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.session import is_folder, work_dir
from quarry.streaming import access as access_stream
from quarry.streaming import flights as flight_stream
from quarry.streaming import traffic as traffic_stream


def _table_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A table as a stream: the files of its folder, or the one file, which Spark only streams from the folder above."""
    name = f"{table}.parquet"
    if is_folder(spark, f"{data_dir}/{name}"):
        return flight_stream.read_line_stream(spark, f"{data_dir}/{name}")
    return flight_stream.read_line_stream(spark, data_dir, name)


def _run_flight_stream(spark: SparkSession, data_dir: str, state_dir: str | None) -> str:
    base = state_dir or work_dir(spark, "route-count-stream")
    lines = _table_stream(spark, data_dir, "flight_lines")
    flight_stream.start_route_counts(lines, f"{base}/checkpoint", f"{base}/counts").awaitTermination()
    return f"{base}/counts"


def route_counts_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Route counts maintained by a stream over the flight line files."""
    return flight_stream.current_route_counts(spark, _run_flight_stream(spark, data_dir, state_dir))


def most_frequent_dest_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Most frequent destinations kept current by the streaming route counts."""
    return flight_stream.current_top_destinations(spark, _run_flight_stream(spark, data_dir, state_dir))


def latest_accesses_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """The three latest requests per address maintained by a stream over the access-log files."""
    base = state_dir or work_dir(spark, "latest-access-stream")
    lines = _table_stream(spark, data_dir, "access_lines")
    for q in access_stream.start_latest_accesses(lines, f"{base}/checkpoint", f"{base}/latest", f"{base}/rejects"):
        q.awaitTermination()
    return access_stream.current_latest_accesses(spark, f"{base}/latest")


def hourly_traffic_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Requests, server errors and bytes sent per UTC hour, maintained by a stream over the access-log files."""
    base = state_dir or work_dir(spark, "hourly-traffic-stream")
    lines = _table_stream(spark, data_dir, "access_lines")
    traffic_stream.start_hourly_traffic(lines, f"{base}/checkpoint", f"{base}/hours").awaitTermination()
    return traffic_stream.current_hourly_traffic(spark, f"{base}/hours")

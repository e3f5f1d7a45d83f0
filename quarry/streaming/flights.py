"""Route counts and most frequent destinations, maintained while flight files arrive.

The stream counts valid lines per route in Spark's state store (one row per
route, however many lines arrive) and emits, each micro-batch, the routes
whose counts changed with their new totals. The sink appends these totals;
since counts only grow, the current count of a route is the largest total
written for it, so a replayed micro-batch that writes the same totals again
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.operators.grouping import most_frequent
from quarry.session import path_exists
from quarry.sources import flights as src

LINE_SCHEMA = "file_name string, line_no long, line string"
ROUTE_KEYS = ("carrier", "origin", "dest")
SINK_SCHEMA = "carrier string, origin string, dest string, n long, batch_id long"


def read_line_stream(
    spark: SparkSession, source_dir: str, file_pattern: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parquet line files landing in ``source_dir`` as a stream of ``(file_name, line_no, line)``."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def start_route_counts(
    lines: DataFrame, checkpoint_dir: str, sink_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Start the streaming route count; ``available_now`` processes what has landed, then stops."""
    counts = src.filter_valid_flights(src.scan_flights(lines)).groupBy(*ROUTE_KEYS).agg(F.count(F.lit(1)).alias("n"))

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.select(*ROUTE_KEYS, "n", F.lit(batch_id).cast("long").alias("batch_id")).write.mode("append").parquet(sink_dir)

    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir).foreachBatch(append)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_route_counts(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The latest count of every route written so far."""
    if not path_exists(spark, sink_dir):
        return spark.createDataFrame([], "carrier string, origin string, dest string, n long")
    return spark.read.schema(SINK_SCHEMA).parquet(sink_dir).groupBy(*ROUTE_KEYS).agg(F.max("n").alias("n"))


def current_top_destinations(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The current most frequent destination per carrier and origin."""
    return most_frequent(current_route_counts(spark, sink_dir), ("carrier", "origin"), "dest")

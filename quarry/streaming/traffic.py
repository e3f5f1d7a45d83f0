"""Requests, server errors and bytes sent per hour, maintained while log lines arrive.

The state store holds one row per hour. No watermark is used, so a line that is
days late still counts. Each micro-batch appends the new totals of the hours it
changed; totals only grow, so the largest ones written for an hour are current and a
replayed micro-batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.session import path_exists
from quarry.sources.access_log import scan_outcomes

TOTALS = ("requests", "server_errors", "bytes")
SINK_SCHEMA = "hour timestamp, requests long, server_errors long, bytes long"


def hourly_traffic(lines: DataFrame) -> DataFrame:
    """``(hour, requests, server_errors, bytes)`` per UTC hour of the lines, streamed or not."""
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("ts") / 3600) * 3600)
    return scan_outcomes(lines).groupBy(hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("status").startswith("5"), 1)).alias("server_errors"),
        F.sum("bytes").alias("bytes"),
    )


def start_hourly_traffic(lines: DataFrame, checkpoint_dir: str, sink_dir: str, available_now: bool = True) -> StreamingQuery:
    """Start the hourly totals; ``available_now`` processes what has landed, then stops."""

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(sink_dir)

    writer = hourly_traffic(lines).writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.foreachBatch(append).start()


def current_hourly_traffic(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The latest totals of every hour written so far."""
    if not path_exists(spark, sink_dir):
        return spark.createDataFrame([], SINK_SCHEMA)
    return spark.read.schema(SINK_SCHEMA).parquet(sink_dir).groupBy("hour").agg(*(F.max(c).alias(c) for c in TOTALS))

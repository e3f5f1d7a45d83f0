"""The three latest requests per client address, maintained while log lines stream in.

Each micro-batch appends the latest requests (instant descending, then time text
ascending) that every address has in it, three at most. Only these can be among the
three latest of all, so the current answer is picked from what has been appended. No
watermark is used: a line that arrives days late still takes its place. A replayed
micro-batch appends the same rows again, which count once. Unreadable lines are
quarantined by a second query over the same source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from quarry.operators.grouping import top_k_per_group
from quarry.session import path_exists
from quarry.sources.access_log import parse_access_lines

K = 3
SINK_SCHEMA = "ip string, batch_id long, pos int, k int, ts_us long, ts_text string"


def start_latest_accesses(
    lines: DataFrame, checkpoint_dir: str, sink_dir: str, rejects_dir: str, k: int = K, available_now: bool = True
) -> list[StreamingQuery]:
    """Start the latest-requests stream and the quarantine stream; returns both queries."""
    parsed = parse_access_lines(lines)
    good = parsed.where("ok").select("ip", F.unix_micros("ts").alias("ts_us"), "ts_text")
    rejects = parsed.where(~F.col("ok")).select("file_name", "line_no", "line")

    def append(batch: DataFrame, batch_id: int) -> None:
        latest = top_k_per_group(batch, ["ip"], [F.desc("ts_us"), "ts_text"], k)
        columns = ("ip", F.lit(batch_id).cast("long").alias("batch_id"), "pos", F.lit(k).alias("k"), "ts_us", "ts_text")
        latest.select(*columns).write.mode("append").parquet(_batches(sink_dir))

    def started(writer: DataStreamWriter, name: str) -> StreamingQuery:
        writer = writer.option("checkpointLocation", f"{checkpoint_dir}/{name}")
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()

    return [
        started(good.writeStream.foreachBatch(append), "latest-by-batch"),
        started(rejects.writeStream.format("parquet").option("path", rejects_dir), "rejects"),
    ]


def _batches(sink_dir: str) -> str:
    return f"{sink_dir}/batches"


def current_latest_accesses(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Each address's current latest requests: ``(ip, pos, ts, ts_text)``."""
    if not path_exists(spark, _batches(sink_dir)):
        return spark.createDataFrame([], "ip string, pos int, ts timestamp, ts_text string")
    # Dealt by address first, so that dropping copies and picking the latest need one shuffle.
    rows = spark.read.schema(SINK_SCHEMA).parquet(_batches(sink_dir)).repartition("ip").distinct()
    latest = top_k_per_group(rows, ["ip"], [F.desc("ts_us"), "ts_text"], F.col("k"))
    return latest.select("ip", "pos", F.timestamp_micros("ts_us").alias("ts"), "ts_text")

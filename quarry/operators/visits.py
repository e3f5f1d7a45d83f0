"""Visits: runs of requests by one client without a long pause between them, and the steps within."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAUSE_SECONDS = 30 * 60
SECONDS_PER_DAY = 86_400


def visits(requests: DataFrame, pause_seconds: int = PAUSE_SECONDS) -> DataFrame:
    """``(ip, ts)`` requests -> ``(ip, visit_start, visit_end, requests)``, one row per visit.

    A request more than ``pause_seconds`` after the one before it starts a new
    visit. Requests are first counted per instant, then joined into runs within
    each day, and the few runs of a day into visits. So no task sorts all
    requests of a busy address.
    """
    instants = requests.groupBy("ip", "ts").agg(F.count(F.lit(1)).alias("requests"))
    day = F.floor(F.unix_seconds("ts") / SECONDS_PER_DAY)
    single = instants.select("ip", day.alias("day"), F.col("ts").alias("visit_start"), F.col("ts").alias("visit_end"), "requests")
    return _joined(_joined(single, ["ip", "day"], pause_seconds), ["ip"], pause_seconds)


def page_steps(requests: DataFrame, pause_seconds: int = PAUSE_SECONDS) -> DataFrame:
    """``(page, next_page, steps, share)``: how often a client's next request after one page is another.

    Takes ``(ip, ts, file_name, line_no, page)``; the next request must come within
    ``pause_seconds``. ``share`` is of all steps from the page. Requests are put in order within
    each day of an address; a day's last one meets the first of the address's next day.
    """
    placed = requests.select("ip", F.floor(F.unix_seconds("ts") / SECONDS_PER_DAY).alias("day"), F.struct("ts", "file_name", "line_no", "page").alias("own"))
    within = placed.select("own", F.lead("own").over(Window.partitionBy("ip", "day").orderBy("own")).alias("after"))
    days = placed.groupBy("ip", "day").agg(F.min("own").alias("first"), F.max("own").alias("own"))
    between = days.select("own", F.lead("first").over(Window.partitionBy("ip").orderBy("day")).alias("after"))
    soon = F.unix_micros("after.ts") - F.unix_micros("own.ts") <= pause_seconds * 1_000_000
    steps = within.unionByName(between).where(soon).groupBy(F.col("own.page").alias("page"), F.col("after.page").alias("next_page"))
    counts = steps.agg(F.count(F.lit(1)).alias("steps"))
    return counts.withColumn("share", F.col("steps") / F.sum("steps").over(Window.partitionBy("page")))


def _joined(runs: DataFrame, keys: list[str], pause_seconds: int) -> DataFrame:
    """Runs of the same keys joined where no long pause lies between them."""
    in_order = Window.partitionBy(*keys).orderBy("visit_start")
    pause = F.unix_micros("visit_start") - F.unix_micros(F.lag("visit_end").over(in_order))
    marked = runs.withColumn("starts", F.when(pause > pause_seconds * 1_000_000, 1).otherwise(0))
    return (
        marked.withColumn("visit", F.sum("starts").over(in_order))
        .groupBy(*keys, "visit")
        .agg(F.min("visit_start").alias("visit_start"), F.max("visit_end").alias("visit_end"), F.sum("requests").alias("requests"))
        .drop("visit")
    )

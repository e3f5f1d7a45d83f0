"""Counting, modes, top-k per group, ordered output and global row numbers."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import materialize

OrderSpec = Sequence[Column | str]


def _cols(order: OrderSpec) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def count_by(df: DataFrame, keys: Sequence[str], name: str = "n") -> DataFrame:
    """Rows per distinct key: one aggregation, combined map-side before the shuffle."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def most_frequent(counts: DataFrame, keys: Sequence[str], value: str, count: str = "n") -> DataFrame:
    """The mode of ``value`` per group of ``keys`` from pre-computed counts.

    Takes the largest count; among equal counts the smallest value in binary
    order wins. Expressed as ``min(struct(-count, value))``, so it is a plain
    aggregation with a partial step on each map task.
    """
    best = F.min(F.struct((-F.col(count)).alias("neg"), F.col(value).alias("v")))
    return counts.groupBy(*keys).agg(best.alias("_best")).select(
        *keys, F.col("_best.v").alias(value), (-F.col("_best.neg")).alias(count)
    )


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: OrderSpec, k: int | Column, pos: str = "pos") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered ``pos`` from 1.

    If ``k`` is a number, ``row_number`` with a filter on it is planned with a partial group limit on
    each map task, so at most ``k`` rows per group and task cross the shuffle:
    a hot group costs no more than any other.
    """
    w = Window.partitionBy(*keys).orderBy(*_cols(order))
    return df.withColumn(pos, F.row_number().over(w)).where(F.col(pos) <= k)


def sort_within_groups(df: DataFrame, keys: Sequence[str], order: OrderSpec, pos: str = "pos") -> DataFrame:
    """All rows, each group of ``keys`` together and its rows in ``order``; ``pos`` numbers them in the group.

    The result is totally ordered by ``keys`` then ``order``.
    """
    w = Window.partitionBy(*keys).orderBy(*_cols(order))
    return df.withColumn(pos, F.row_number().over(w)).orderBy(*[F.col(k) for k in keys], *_cols(order))


def top_k(df: DataFrame, order: OrderSpec, k: int, pos: str | None = None) -> DataFrame:
    """The first ``k`` rows in ``order`` (a distributed take-ordered), optionally numbered."""
    cols = _cols(order)
    head = df.orderBy(*cols).limit(k)
    if pos is None:
        return head
    # At most k rows reach this window.
    return head.withColumn(pos, F.row_number().over(Window.orderBy(*cols))).orderBy(pos)


def number_rows(df: DataFrame, order: OrderSpec, name: str = "seq") -> DataFrame:
    """Number all rows 1, 2, ... in a total ``order`` without moving them to one task.

    The rows are range-partitioned and sorted, and the sorted result is
    checkpointed so that the numbering is fixed. Inside a partition,
    ``monotonically_increasing_id`` counts rows in sorted order; each
    partition's offset is the number of rows in the partitions before it,
    taken from a table with one row per partition. ``order`` must be total.
    The rows come out in numbering order, so they can be written as they are.
    """
    cols = _cols(order)
    ordered = materialize(
        df.orderBy(*cols).withColumn("_pid", F.spark_partition_id()).withColumn("_rid", F.monotonically_increasing_id())
    )
    per_part = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: bounded by the partition count, not by the data.
    offsets = per_part.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_off"),
    )
    local = F.col("_rid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    # The broadcast join keeps the sorted side's partitions and row order, so
    # the result is already in ``name`` order: partition i holds the i-th range.
    return (
        ordered.join(F.broadcast(offsets), "_pid")
        .withColumn(name, F.col("_off") + local + 1)
        .drop("_pid", "_rid", "_off")
    )


def sorted_and_numbered(rows: DataFrame, order: Sequence[Column], name: str = "seq") -> DataFrame:
    """Sort wide rows and number them 1, 2, ..., with a single shuffle and no further copy of them.

    Ranges are found and counted by the ``order`` columns alone; then every row is sent to
    its range and sorted there. ``order`` must be total and ascending, and ``rows`` is
    read twice, so it should be a stored table. The rows come out in numbering order.
    """
    key, ranges = F.struct(*order), int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = rows.select(key.alias("key"))
    kind, keys = keys.schema["key"].dataType, keys.repartitionByRange(ranges, "key").withColumn("range", F.spark_partition_id())
    # One row per range: bounded by the partition count, not by the data.
    counted = keys.groupBy("range").agg(F.min("key").alias("least"), F.count(F.lit(1)).alias("rows")).orderBy("range").collect()

    def range_in(first: int, last: int) -> Column:
        if first >= last:
            return F.lit(first)
        middle = (first + last + 1) // 2
        return F.when(key < F.struct(*map(F.lit, counted[middle]["least"])).cast(kind), range_in(first, middle - 1)).otherwise(range_in(middle, last))

    starts = F.array(*(F.lit(start).cast("long") for start in accumulate((row["rows"] for row in counted[:-1]), initial=0)))
    placed = rows.withColumn("_range", range_in(0, len(counted) - 1)).repartitionById(max(len(counted), 1), F.col("_range"))
    # the lower 33 bits of these ids count the rows of a partition
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    return placed.sortWithinPartitions(*order).withColumn(name, F.get(starts, F.col("_range")) + place + 1).drop("_range")

"""Numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Blocks that a group is cut into by the hash of its rows.
BLOCKS = 64


def numbered(df: DataFrame, groups: list[str], order: list[str], name: str, ties: tuple[str, ...] = ()) -> DataFrame:
    """Add ``name``: 0, 1, 2 and so on within each group, in an order that reruns keep.

    A group is numbered block by block from the blocks' row counts, so no task
    holds a whole group. Group columns must not be null. Rows equal in ``order``
    go by ``ties``, or else may trade their numbers.
    """
    blocks = df.withColumn("_block", F.pmod(F.xxhash64(*order), F.lit(BLOCKS)).cast("int"))
    earlier = Window.partitionBy(*groups).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        blocks.groupBy(*groups, "_block")
        .agg(F.count("*").alias("_rows"))
        .select(*groups, "_block", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    )
    within = F.row_number().over(Window.partitionBy(*groups, "_block").orderBy(*order, *ties))
    return blocks.join(starts, [*groups, "_block"]).withColumn(name, F.col("_start") + within - 1).drop("_block", "_start")

"""Steps that the corpus operators share: stored tables, Arrow columns, bounded groups."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import stored


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A table of a data folder."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def with_row_keys(docs: DataFrame) -> DataFrame:
    """The rows with a unique ``_row``, stored so that every later step sees the same.

    Ids may be null or shared by different documents; this key never is.
    """
    return stored(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], dict | None], schema: str) -> DataFrame:
    """Apply a function from one Arrow batch to named columns, batch by batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows and (columns := function(batch)) is not None:
                yield pa.RecordBatch.from_pydict(columns)

    return df.mapInArrow(run, schema)


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The texts of a batch, a null as an empty text."""
    return [text or "" for text in batch.column(column).to_pylist()]


def groups_of(batches: Iterator[pa.RecordBatch], keys: list[str], rows: int = 0) -> Iterator[pa.Table]:
    """Cut a partition sorted by ``keys`` into tables that hold whole groups.

    Each table has at least ``rows`` rows, but for the last.
    """
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        size += batch.num_rows
        if size < rows:
            continue
        table = pa.Table.from_batches(held)
        cut = group_starts(table, keys)[-1]
        if cut:
            yield table.slice(0, cut)
        rest = table.slice(cut).combine_chunks()
        held, size = rest.to_batches(), rest.num_rows
    if held:
        yield pa.Table.from_batches(held)


def group_starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    """The first row of each run of equal keys."""
    new = np.zeros(table.num_rows, bool)
    new[0] = True
    for key in keys:
        values = table.column(key).to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


def meeting_groups(postings: DataFrame, keys: list[str], member: str, block_rows: int) -> DataFrame:
    """Postings whose key has several members, split so that no group is large.

    A key with more than ``block_rows`` members is cut into blocks by the hash
    of the member, and every two blocks meet in one group, marked by the columns
    ``block``, ``low`` and ``high``. Every two members of a key so meet in
    exactly one group, and no group outgrows twice ``block_rows`` by much.
    """
    counts = postings.groupBy(*keys).agg(F.count("*").alias("members")).where("members > 1")
    blocks = F.ceil(F.col("members") / block_rows).cast("int")
    return (
        postings.join(counts, keys)
        .withColumn("blocks", blocks)
        .withColumn("block", F.pmod(F.xxhash64(member), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
        .drop("members", "blocks", "other")
    )

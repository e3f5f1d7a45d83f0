"""Near-duplicate embeddings by cross-polytope hashing.

A vector is turned by random signs and fast Hadamard transforms, three times
over, and takes the nearest signed axis as its hash. Two such hashes make a
bucket of one table. Close vectors may fall on either side of a boundary, so each
vector enters its nearest few buckets in every table. Vectors that meet have their
cosine computed in double precision, so no link is wrong; with the defaults fewer
than one pair in a thousand at a cosine of 0.93 never meets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import group_starts, groups_of, map_batches, meeting_groups, read
from quarry.operators.components import components
from quarry.session import stored

MIN_COSINE = 0.93
TABLES = 8
PROBES = 3
SEED = 20
#: Most members of a bucket that meet in one block.
BLOCK_ROWS = 2048


def hadamard(x: np.ndarray) -> np.ndarray:
    """The fast Hadamard transform of each row; the row length is a power of two."""
    rows, size = x.shape
    step = 1
    while step < size:
        halves = x.reshape(rows, size // (2 * step), 2, step)
        x = np.stack([halves[:, :, 0] + halves[:, :, 1], halves[:, :, 0] - halves[:, :, 1]], axis=2).reshape(rows, size)
        step *= 2
    return x


def bucket_codes(vectors: np.ndarray, tables: int = TABLES, probes: int = PROBES) -> np.ndarray:
    """The buckets of each unit vector, ``probes`` for each table, nearest first."""
    rows, dims = vectors.shape
    size = max(4, 1 << (dims - 1).bit_length())
    padded = np.zeros((rows, size))
    padded[:, :dims] = vectors
    signs = np.random.default_rng(SEED).choice([-1.0, 1.0], (tables, 2, 3, size))
    codes = np.empty((rows, tables, probes), np.int64)
    for table in range(tables):
        axes, losses = [], []
        for turns in signs[table]:
            turned = padded
            for turn in turns:
                turned = hadamard(turned * turn)
            turned /= size**1.5
            near = np.argsort(-np.abs(turned), axis=1, kind="stable")[:, :3]
            value = np.take_along_axis(turned, near, 1)
            axes.append(2 * near + (value < 0))
            losses.append((np.abs(value[:, :1]) - np.abs(value)) ** 2)
        code = (axes[0][:, :, None] * 2 * size + axes[1][:, None, :]).reshape(rows, 9)
        loss = (losses[0][:, :, None] + losses[1][:, None, :]).reshape(rows, 9)
        best = np.argsort(loss, axis=1, kind="stable")[:, :probes]
        codes[:, table] = np.take_along_axis(code, best, 1) + table * 4 * size * size
    return codes.reshape(rows, tables * probes)


def unit_rows(column: pa.Array, dims: int) -> np.ndarray:
    """Equally long lists as rows of length one, in double precision."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dims)
    values /= np.abs(values).max(axis=1, keepdims=True)
    return values / np.sqrt((values * values).sum(axis=1, keepdims=True))


def linked_pairs(units: np.ndarray, group: np.ndarray, min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the same group, groups lying together, whose cosine reaches the minimum."""
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    at, shift = np.arange(len(group)), 1
    while len(at := at[at + shift < len(group)]) and len(at := at[group[at] == group[at + shift]]):
        for part in np.array_split(at, len(at) // 100_000 + 1):
            near = part[np.einsum("ij,ij->i", units[part], units[part + shift]) >= min_cosine]
            left.append(near)
            right.append(near + shift)
        shift += 1
    return np.concatenate(left), np.concatenate(right)


def least_reached(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``size`` nodes the smallest that the links ``a``-``b`` reach."""
    root = np.arange(size)
    while True:
        before = root.copy()
        np.minimum.at(root, a, root[b])
        np.minimum.at(root, b, root[a])
        root = root[root]
        if (root == before).all():
            return root


def _distinct_links(distinct: DataFrame, min_cosine: float) -> DataFrame:
    """For each group of meeting vectors: ``first_id``, the vectors it links to there, and one it hangs together with.

    Two vectors may meet in several buckets; their link counts in the bucket
    with the smallest code.
    """

    def hashed(batch: pa.RecordBatch) -> dict:
        sizes = batch.column("dims").to_numpy()
        codes: list = [None] * len(sizes)
        for dims in np.unique(sizes):
            rows = np.flatnonzero(sizes == dims)
            for row, found in zip(rows, bucket_codes(unit_rows(batch.column("embedding").take(pa.array(rows)), dims))):
                codes[row] = found
        return {"first_id": batch.column("first_id"), "codes": pa.array(codes, pa.list_(pa.int64()))}

    codes = stored(map_batches(distinct.select("first_id", "dims", "embedding"), hashed, "first_id long, codes array<long>"), "codes")
    keyed = distinct.select("first_id", "label", "dims").join(codes, "first_id")
    postings = keyed.select("first_id", "label", "dims", F.explode("codes").alias("code"))
    groups = ["dims", "label", "code", "low", "high"]
    met = meeting_groups(postings, groups[:3], "first_id", BLOCK_ROWS).drop("label", "dims")
    rows = met.join(distinct.select("first_id", "label", "dims", "embedding", "copies"), "first_id").join(codes, "first_id")
    placed = rows.repartition(*groups).sortWithinPartitions(*groups)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in groups_of(batches, groups):
            edges = [*group_starts(whole, ["dims"]), whole.num_rows]
            for start, end in zip(edges, edges[1:]):
                table = whole.slice(start, end - start).combine_chunks()
                group = np.zeros(table.num_rows, np.int64)
                group[group_starts(table, groups)] = 1
                units = unit_rows(table.column("embedding").combine_chunks(), table.column("dims")[0].as_py())
                a, b = linked_pairs(units, group.cumsum(), min_cosine)
                block, low, high, code, copies, ids = (
                    table.column(name).to_numpy() for name in ("block", "low", "high", "code", "copies", "first_id")
                )
                codes = table.column("codes").combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)
                counted = np.zeros(len(a), bool)
                for part in np.array_split(np.arange(len(a)), len(a) // 10_000 + 1):
                    i, j = a[part], b[part]
                    common = (codes[i][:, :, None] == codes[j][:, None, :]).any(axis=2)
                    least = np.where(common, codes[i], np.iinfo(np.int64).max).min(axis=1)
                    counted[part] = (least == code[i]) & ((block[i] != block[j]) | (low[i] == high[i]))
                a, b = a[counted], b[counted]
                links = np.zeros(table.num_rows, np.int64)
                np.add.at(links, a, copies[b])
                np.add.at(links, b, copies[a])
                found = np.flatnonzero(links)
                root = least_reached(table.num_rows, a, b)
                yield pa.RecordBatch.from_pydict({"first_id": ids[found], "links": links[found], "other": ids[root[found]]})

    return placed.mapInArrow(run, "first_id long, links long, other long")


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Links between vectors of one label whose cosine is at least ``min_cosine``.

    Takes ``vec_id``, ``label`` and ``embedding``; returns for each row ``vec_id``,
    ``n_links`` (other rows linked directly), ``component_id`` (the smallest
    ``vec_id`` that links reach) and ``kept`` (whether that is the row itself).
    Equal vectors are compared once and counted by their number. Rows with a null
    label, and vectors that are null, empty, zero or hold a null or non-finite
    number, link with nothing; nor do vectors of different lengths.
    """
    usable = (
        F.col("label").isNotNull()
        & F.col("vec_id").isNotNull()
        & F.coalesce(F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False))
        & F.coalesce(F.exists("embedding", lambda x: x != 0), F.lit(False))
    )
    rows = vectors.select("vec_id", "label", "embedding", usable.alias("usable"))
    distinct = stored(
        rows.where("usable")
        .groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumn("dims", F.size("embedding")),
        "vectors",
    )
    found = stored(_distinct_links(distinct, min_cosine), "vector-links")
    totals = found.groupBy("first_id").agg(F.sum("links").alias("links"))
    roots = components(found.select(F.col("first_id").alias("a"), F.col("other").alias("b")))
    known = (
        distinct.join(totals, "first_id", "left")
        .join(roots.withColumnRenamed("node", "first_id"), "first_id", "left")
        .select(
            "label",
            "embedding",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "first_id").alias("component_id"),
        )
    )
    linked = rows.where("usable").join(known, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.where("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all rows of ``embeddings``."""
    return near_duplicate_vectors(read(spark, folder, "embeddings"))

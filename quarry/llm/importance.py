"""Draw documents towards the distribution of a target corpus.

Words fall into buckets by hash. A bucket's gain tells how much commoner it is in
the target than in the documents, and a document weighs the sum of its gains. The
sum is taken over bits: the counts of a document's buckets and the gains of all
buckets are both sliced into planes of one bit for each bucket, and every two planes
that share set bits add their number, times a power of two. The result is exact.
Random noise of the Gumbel kind then turns the largest scores into a fair draw
without repeats, in proportion to the weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import map_batches, read, with_row_keys
from quarry.operators.grouping import number_rows
from quarry.session import stored

BUCKETS = 10_000
#: Features are runs of one up to this many words.
MOST_WORDS = 1
#: Documents with fewer words are never drawn.
LEAST_WORDS = 20
#: Share of the documents with enough words that is drawn.
PERCENT = 10
SEED = 2024
#: Gains are whole thousandths of a natural logarithm.
GAIN_UNIT = 1000
#: Documents whose planes are held at once.
BLOCK_DOCS = 1024
#: A-Z to lower case; all other bytes that are no digit, letter or part of a longer character to a space.
WORD_BYTES = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in bytes(range(256)).lower())


def feature_buckets(text: bytes, most_words: int = MOST_WORDS, buckets: int = BUCKETS) -> np.ndarray:
    """The bucket of every run of up to ``most_words`` words of a text, repeats included."""
    words = text.translate(WORD_BYTES).split()
    features = list(words)
    for size in range(2, most_words + 1):
        features += [b" ".join(words[at : at + size]) for at in range(len(words) - size + 1)]
    return np.fromiter(map(crc32, features), np.int64, len(features)) % buckets


def bucket_totals(texts: DataFrame, most_words: int = MOST_WORDS, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket; a null text has none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column("text").to_pylist():
                totals += np.bincount(feature_buckets(text or b"", most_words, buckets), minlength=buckets)
        held = np.flatnonzero(totals)
        yield pa.RecordBatch.from_pydict({"bucket": held, "total": totals[held]})

    counted = texts.select(F.col("text").cast("binary").alias("text")).mapInArrow(run, "bucket long, total long")
    totals = np.zeros(buckets, np.int64)
    for bucket, total in counted.groupBy("bucket").agg(F.sum("total")).collect():
        totals[bucket] = total
    return totals


def bucket_gains(totals: np.ndarray, target_totals: np.ndarray) -> np.ndarray:
    """The gain of each bucket, every bucket counted once more than it was seen."""
    every, target_every = int(totals.sum()) + len(totals), int(target_totals.sum()) + len(totals)
    ratios = ((t + 1) * every / ((s + 1) * target_every) for s, t in zip(totals.tolist(), target_totals.tolist()))
    return np.array([math.floor(GAIN_UNIT * math.log(ratio)) for ratio in ratios], np.int64)


def gain_planes(gains: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Each bit of the gains as a plane, with what it is worth; the last, for negative gains, is worth less than 0."""
    top = int(np.abs(gains).max(initial=0)).bit_length()
    worth = [1 << bit for bit in range(top)] + [-(1 << top)]
    return [(value, _words_of(np.packbits(gains >> bit & 1, bitorder="little")[None])[0]) for bit, value in enumerate(worth)]


def _words_of(planes: np.ndarray) -> np.ndarray:
    """Rows of bytes as rows of 64-bit words, filled up with zeros."""
    return np.pad(planes, ((0, 0), (0, -planes.shape[1] % 8))).view(np.uint64)


def weights_of(features: list[np.ndarray], planes: list[tuple[int, np.ndarray]], buckets: int = BUCKETS) -> np.ndarray:
    """The exact sum of gains over the features of each document."""
    owners = np.repeat(np.arange(len(features)), [len(f) for f in features])
    places, counts = np.unique(owners * buckets + np.concatenate([*features, np.zeros(0, np.int64)]), return_counts=True)
    owners, places = np.divmod(places, buckets)
    weights = np.zeros(len(features), np.int64)
    for bit in range(int(counts.max(initial=0)).bit_length()):
        has = np.flatnonzero(counts >> bit & 1)
        rows, row = np.unique(owners[has], return_inverse=True)
        plane = np.zeros((len(rows), -(-buckets // 8)), np.uint8)
        np.add.at(plane, (row, places[has] >> 3), np.left_shift(1, places[has] & 7).astype(np.uint8))
        plane = _words_of(plane)
        for worth, gain in planes:
            weights[rows] += (worth << bit) * np.bitwise_count(plane & gain).sum(axis=1, dtype=np.int64)
    return weights


def importance_weights(
    docs: DataFrame, target: DataFrame, most_words: int = MOST_WORDS, buckets: int = BUCKETS, keys: tuple[str, ...] = ()
) -> DataFrame:
    """``doc_id``, ``n_features`` and ``weight`` of every row, and the columns named in ``keys``.

    Both tables give their ``text``; a null one has no words and weighs 0. The driver
    holds two totals for each bucket, whatever the number of documents.
    """
    gains = bucket_gains(bucket_totals(docs, most_words, buckets), bucket_totals(target, most_words, buckets))
    planes = gain_planes(gains)
    kept = ["doc_id", *keys]

    def run(batch: pa.RecordBatch) -> dict:
        texts = batch.column("text").to_pylist()
        sizes, weights = [], []
        for at in range(0, len(texts), BLOCK_DOCS):
            features = [feature_buckets(text or b"", most_words, buckets) for text in texts[at : at + BLOCK_DOCS]]
            sizes += [len(f) for f in features]
            weights.append(weights_of(features, planes, buckets))
        found = {"n_features": np.array(sizes, np.int64), "weight": np.concatenate(weights)}
        return {name: batch.column(name) for name in kept} | found

    schema = ", ".join(f"`{name}` {docs.schema[name].dataType.simpleString()}" for name in kept)
    texts = docs.select(*kept, F.col("text").cast("binary").alias("text"))
    return map_batches(texts, run, f"{schema}, n_features long, weight long")


def noise(seed: int = SEED) -> F.Column:
    """Gumbel noise in gain units, fixed by the seed and ``doc_id``; a null id counts as an empty one."""
    named = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    draw = F.conv(F.substring(F.sha2(named, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-GAIN_UNIT * F.log(-F.log((draw + 0.5) / 2**32)))


def ranked(
    docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED, keys: tuple[str, ...] = ()
) -> DataFrame:
    """Every row with its ``weight`` and ``score``, and its ``rank`` from 1 if it is drawn.

    Of the rows with at least ``least_words`` words, ``percent`` in a hundred are drawn:
    those with the highest scores, the smaller ``doc_id`` first among equals. Rows that
    repeat take part one by one.
    """
    scored = stored(
        importance_weights(docs, target, keys=keys).withColumn("score", F.col("weight") + noise(seed)), "importance"
    )
    enough = F.col("n_features") >= least_words
    drawn = scored.where(enough).count() * percent // 100
    order = [F.when(enough, 0).otherwise(1), F.desc("score"), "doc_id", "n_features", *keys]
    numbered = number_rows(scored, order, "rank")
    return numbered.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))


def resampled(docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """The drawn documents with all their columns."""
    rows = with_row_keys(docs)
    drawn = ranked(rows, target, percent, least_words, seed, ("_row",)).where("rank is not null").select("_row")
    return rows.join(drawn, "_row", "left_semi").select(docs.columns)


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Weight, score and rank of all documents, drawn towards the texts of the benchmark."""
    rows = ranked(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return rows.select("doc_id", "n_features", "weight", "score", "rank")

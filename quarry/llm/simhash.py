"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, read as eight bytes. Two fingerprints that differ in
few bits share most bytes at the same places, so an inverted index on bytes and
their places finds every pair: with at most ``d`` differing bits, at least
``8 - d`` places agree. Postings are kept for three places at once, chosen so
that any ``8 - d`` agreeing places contain one of the triples; this keeps the
lists short in large corpora. Pairs that meet have their agreeing places
counted, and those with enough are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import group_starts, groups_of, map_batches, meeting_groups, read, texts_of, with_row_keys
from quarry.operators.components import components
from quarry.session import stored

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
#: Most members of a posting list that one task compares at once.
BLOCK_ROWS = 8192


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included; 0 without words.

    Words are runs of other characters than ASCII white space, A-Z in lower case.
    A text with fewer words than a shingle is one shingle.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(word) + 1 for word in words))
    size = min(shingle_words, len(words))
    starts = [0, *ends[: len(words) - size]]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a : b - 1], SEED) for a, b in zip(starts, ends[size - 1 :])], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``simhash`` (64 bits as a signed long) of each row; a null text counts as empty."""

    def run(batch: pa.RecordBatch) -> dict:
        values = np.array([fingerprint(text, shingle_words) for text in texts_of(batch)], np.uint64)
        return {"doc_id": batch.column("doc_id"), "simhash": values.view(np.int64)}

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", "text"), run, f"doc_id {kind}, simhash long")


def posting_places(max_distance: int) -> list[tuple[int, ...]]:
    """Groups of up to three byte places, one of which any two close fingerprints share."""
    if not 0 <= max_distance <= 7:
        raise ValueError("eight bytes guarantee a shared one for at most 7 differing bits")
    shared = 8 - max_distance
    width = min(3, shared)
    open_cases = {frozenset(c) for c in combinations(range(8), shared)}
    chosen = []
    while open_cases:
        best = max(combinations(range(8), width), key=lambda c: sum(case.issuperset(c) for case in open_cases))
        chosen.append(best)
        open_cases = {case for case in open_cases if not case.issuperset(best)}
    return chosen


def close_links(values: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all distinct fingerprints of one group which close pairs connect.

    Walks from one fingerprint to all not yet reached, so a dense group costs
    little more than one pass, and gives at most one link for each fingerprint.
    """
    left, right = [], []
    rest = values
    while len(rest) > 1:
        start, rest = rest[0], rest[1:]
        frontier = [start]
        while frontier and len(rest):
            differing = rest ^ frontier.pop()
            places = (differing[:, None].view(np.uint8) == 0).sum(axis=1)
            near = places >= 8 - max_distance
            near[near] = np.bitwise_count(differing[near]) <= max_distance
            found = rest[near]
            rest = rest[~near]
            frontier.extend(found)
            left.append(found)
            right.append(np.full(len(found), start))
    empty = np.zeros(0, np.uint64)
    return np.concatenate(left or [empty]), np.concatenate(right or [empty])


def fingerprint_links(distinct: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``a``, ``b`` that connect the same distinct fingerprints as all close pairs do."""
    keys = ["places", "bytes"]
    postings = distinct.select(
        "simhash",
        F.explode(
            F.array(
                *(
                    F.struct(
                        F.lit(n).alias("places"),
                        F.col("simhash").bitwiseAND(F.lit(_mask(places))).alias("bytes"),
                    )
                    for n, places in enumerate(posting_places(max_distance))
                )
            )
        ).alias("posting"),
    ).select("simhash", "posting.*")
    groups = [*keys, "low", "high"]
    met = meeting_groups(postings, keys, "simhash", BLOCK_ROWS)
    placed = met.select(*groups, "simhash").repartition(*groups).sortWithinPartitions(*groups)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups_of(batches, groups):
            values = table.column("simhash").to_numpy().view(np.uint64)
            starts = group_starts(table, groups)
            sizes = np.diff([*starts, len(values)])
            pairs = starts[sizes == 2]
            close = np.bitwise_count(values[pairs] ^ values[pairs + 1]) <= max_distance
            found = [(values[pairs[close]], values[pairs[close] + 1])]
            found += [close_links(values[s : s + n], max_distance) for s, n in zip(starts, sizes) if n > 2]
            a, b = (np.concatenate(side).view(np.int64) for side in zip(*found))
            yield pa.RecordBatch.from_pydict({"a": a, "b": b})

    return placed.mapInArrow(run, "a long, b long").distinct()


def _mask(places: tuple[int, ...]) -> int:
    """The bits of some byte places, as a signed 64-bit number."""
    value = sum(0xFF << 8 * place for place in places)
    return value - (1 << 64) if value >> 63 else value


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """The group of near-duplicates of each document.

    Returns ``doc_id``, ``simhash`` and ``component_id``, the smallest ``doc_id``
    that links of at most ``max_distance`` differing bits reach. Repeated rows
    stay repeated. Texts that are null, empty or without words share the
    fingerprint 0 and so form one group.
    """
    marked = stored(fingerprints(docs, shingle_words), "simhash")
    distinct = marked.groupBy("simhash").agg(F.min("doc_id").alias("first_id"))
    roots = components(fingerprint_links(distinct.select("simhash"), max_distance))
    rooted = distinct.join(roots.withColumnRenamed("node", "simhash"), "simhash", "left").withColumn(
        "component", F.coalesce("component", "simhash")
    )
    least = rooted.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return marked.join(rooted.join(least, "component").select("simhash", "component_id"), "simhash")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents, the fingerprint as 16 hexadecimal digits."""
    groups = near_duplicates(read(spark, folder, "documents"))
    digits = F.lower(F.lpad(F.hex("simhash"), 16, "0"))
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def keep_first_of_each_group(docs: DataFrame) -> DataFrame:
    """One row of each near-duplicate group, that with the smallest ``doc_id``, all columns kept.

    Rows are told apart by a key of their own, so those of other groups stay even if
    their ``doc_id`` is null or taken. A null ``doc_id`` comes after all others.
    """
    rows = with_row_keys(docs)
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    groups = near_duplicates(rows.select(place.alias("doc_id"), "text"))
    kept = groups.where("doc_id._row = component_id._row").select("doc_id._row")
    return rows.join(kept, "_row", "left_semi").select(docs.columns)

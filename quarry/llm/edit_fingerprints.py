"""Text fingerprints that stay alike under edits.

A walk reads the characters of a text from the left. At each step it notes the
character under it, then stays or moves on by a coin that depends only on the step
and the character. Walks over two versions of a text part at an edit and fall into
step again soon after, so the number of differing notes follows the number of
edits. A fingerprint keeps the notes of 256 steps, which are drawn alike for all
texts. Fingerprints that agree on a band of notes are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from quarry.llm.tables import group_starts, groups_of, map_batches, meeting_groups, texts_of
from quarry.operators.components import components
from quarry.session import stored

#: Steps kept in a fingerprint, each as one hexadecimal digit.
SLOTS = 256
#: Steps for each character, so that most walks reach the end of their text.
STEPS_PER_CHARACTER = 2
#: Rows of coins; the walk starts over with the first after the last.
COIN_ROWS = 8192
BANDS = 32
MIN_LIKENESS = 0.8
SEED = 6
BLOCK_ROWS = 2048
#: Characters that are walked at once.
BATCH_CHARACTERS = 16_000_000


def coins() -> np.ndarray:
    """One for a move and zero for a stay, by step and character class; class 0 marks the end and stays."""
    table = np.random.default_rng(SEED).integers(0, 2, (COIN_ROWS, 256), np.int64)
    table[:, 0] = 0
    return table


def kept_steps(steps: int) -> dict[int, np.ndarray]:
    """The slots that each step below ``steps`` is noted in.

    A slot keeps the last of its steps that a walk reaches. Those steps lie ever
    further apart, as the records of a random sequence do, so the kept one is spread
    evenly over the walk, and walks of nearly equal length mostly keep the same.
    """
    draw = np.random.default_rng(SEED + 1)
    at = np.zeros(SLOTS)
    found: dict[int, list[int]] = {}
    while len(slots := np.flatnonzero(at < steps)):
        for slot in slots:
            found.setdefault(int(at[slot]), []).append(slot)
        at[slots] = np.floor((at[slots] + 1) / draw.random((64, SLOTS))[0][slots])
    return {step: np.array(slots) for step, slots in found.items()}


def character_classes(text: str) -> np.ndarray:
    """The characters of a text in classes from 1 to 255."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return (points * np.uint32(2654435761) >> np.uint32(8)) % np.uint32(255) + np.uint32(1)


def walk(texts: list[str]) -> np.ndarray:
    """The fingerprint of each text as a row of digits from 0 to 15; all 0 for an empty text."""
    notes = np.zeros((len(texts), SLOTS), np.uint8)
    order = sorted(range(len(texts)), key=lambda n: -len(texts[n]))
    sizes = np.array([len(texts[n]) for n in order])
    start = 0
    while start < len(order) and sizes[start]:
        end = start + max(1, int(np.searchsorted(sizes[start:].cumsum(), BATCH_CHARACTERS, "right")))
        notes[order[start:end]] = _walk_together([texts[n] for n in order[start:end]], sizes[start:end])
        start = end
    return notes


def _walk_together(texts: list[str], sizes: np.ndarray) -> np.ndarray:
    """Fingerprints of texts sorted from long to short, one step of all at a time."""
    classes = np.zeros(sizes.sum() + len(texts), np.uint8)
    places = np.concatenate([[0], (sizes + 1).cumsum()[:-1]])
    for text, place, size in zip(texts, places, sizes):
        classes[place : place + size] = character_classes(text)
    table, steps = coins(), STEPS_PER_CHARACTER * int(sizes[0])
    kept = kept_steps(steps)
    walking = np.searchsorted(-STEPS_PER_CHARACTER * sizes, -np.arange(steps), "left").tolist()
    notes = np.zeros((len(texts), SLOTS), np.uint8)
    active = len(texts)
    for step in range(steps):
        if walking[step] != active:
            active = walking[step]
            places = places[:active]
        here = classes.take(places)
        if step in kept:
            notes[:active, kept[step]] = (here % 16)[:, None]
        places += table[step % COIN_ROWS].take(here)
    return notes


def as_text(notes: np.ndarray) -> list[str]:
    """Fingerprints as hexadecimal digits."""
    digits = np.frombuffer(b"0123456789abcdef", np.uint8)[notes]
    return [row.tobytes().decode() for row in digits]


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The share of equal digits of fingerprints, row by row."""
    return (a == b).mean(axis=-1)


def fingerprints(docs: DataFrame) -> DataFrame:
    """The rows with ``fingerprint`` in place of ``text``; a null text counts as empty."""
    columns = [c for c in docs.columns if c not in ("text", "fingerprint")]
    fields = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in columns)

    def run(batch: pa.RecordBatch) -> dict:
        return {**{c: batch.column(c) for c in columns}, "fingerprint": as_text(walk(texts_of(batch)))}

    return map_batches(docs.select(*columns, "text"), run, f"{fields}fingerprint string")


def similar_texts(marked: DataFrame, min_likeness: float = MIN_LIKENESS) -> DataFrame:
    """Groups of texts whose fingerprints are alike.

    Takes ``doc_id``, ``fingerprint`` and returns them with ``component_id``, the
    smallest ``doc_id`` that pairs of at least ``min_likeness`` reach. Pairs are
    sought among equal bands of eight digits that lie far apart in the fingerprint.
    """
    first = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    distinct = stored(first.withColumn("number", F.xxhash64("fingerprint")), "distinct-fingerprints")
    digits = [F.concat(*(F.substring("fingerprint", 1 + band + BANDS * n, 1) for n in range(SLOTS // BANDS))) for band in range(BANDS)]
    bands = [F.conv(eight, 16, 10).cast("long") + F.lit(band << 32) for band, eight in enumerate(digits)]
    # most bands are met by one fingerprint only, so postings hold its number, and the few that are left get it back
    postings = distinct.select("number", F.explode(F.array(*bands)).alias("band"))
    groups = ["band", "low", "high"]
    met = meeting_groups(postings, ["band"], "number", BLOCK_ROWS).select(*groups, "number")
    met = met.join(distinct.select("number", "fingerprint"), "number").drop("number")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups_of(batches, groups):
            texts = table.column("fingerprint").to_pylist()
            notes = np.frombuffer("".join(texts).encode(), np.uint8).reshape(-1, SLOTS)
            starts = group_starts(table, groups)
            left, right = [], []
            for start, end in zip(starts, [*starts[1:], len(texts)]):
                rest = np.arange(start, end)
                while len(rest) > 1:
                    first, rest = rest[0], rest[1:]
                    frontier = [first]
                    while frontier and len(rest):
                        near = likeness(notes[rest], notes[frontier.pop()]) >= min_likeness
                        found, rest = rest[near], rest[~near]
                        frontier.extend(found)
                        left += [texts[row] for row in found]
                        right += [texts[first]] * len(found)
            yield pa.RecordBatch.from_pydict({"a": pa.array(left, pa.string()), "b": pa.array(right, pa.string())})

    links = met.repartition(*groups).sortWithinPartitions(*groups).mapInArrow(run, "a string, b string")
    roots = components(links).withColumnRenamed("node", "fingerprint")
    rooted = distinct.drop("number").join(roots, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    least = rooted.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return marked.join(rooted.join(least, "component").select("fingerprint", "component_id"), "fingerprint")


@F.pandas_udf(DoubleType())
def near(a: pd.Series, b: pd.Series) -> pd.Series:
    """The likeness of two fingerprint columns."""
    left, right = (np.frombuffer("".join(side).encode(), np.uint8).reshape(-1, SLOTS) for side in (a, b))
    return pd.Series(likeness(left, right))


def compare_versions(docs: DataFrame, versions: DataFrame) -> DataFrame:
    """Fingerprints of documents and of edited versions of them, and how alike they are.

    Takes documents, and versions with the ``doc_id`` they come from, their ``text``
    and the ``next_id`` of another document to compare with. Returns the other
    columns of the versions, ``fingerprint`` and ``edited_fingerprint``, and the
    likeness of the document's fingerprint to its version's and to the other
    document's: ``near_edited``, ``near_next``. If rows repeat a ``doc_id``, the
    smallest fingerprint stands for it.
    """
    own = stored(fingerprints(docs.select("doc_id", "text")).groupBy("doc_id").agg(F.min("fingerprint").alias("fingerprint")), "fingerprints")
    edited = stored(fingerprints(versions).withColumnRenamed("fingerprint", "edited_fingerprint"), "edited-fingerprints")
    other = own.select(F.col("doc_id").alias("next_id"), F.col("fingerprint").alias("next_fingerprint"))
    # ids may be null, and such documents are compared too
    same = own.withColumnRenamed("doc_id", "own_id")
    return (
        edited.join(same, edited["doc_id"].eqNullSafe(same["own_id"]))
        .drop("own_id")
        .join(other.withColumnRenamed("next_id", "other_id"), F.col("next_id").eqNullSafe(F.col("other_id")))
        .drop("other_id")
        .withColumn("near_edited", near("fingerprint", "edited_fingerprint"))
        .withColumn("near_next", near("fingerprint", "next_fingerprint"))
        .drop("next_fingerprint")
    )

"""Pack token sequences of a fixed length with documents.

Which lengths go together is settled on the number of pieces of each length
alone, a table no longer than a sequence whatever the corpus. A sequence starts
with the longest piece left. Its gap is looked up among the lengths still
available: one that fills it exactly, else two or three whose sum does, each found
as the complement of the others. Where no such set exists, the piece that fits
best goes in and the smaller gap is looked up again. Each combination is used as
often as its lengths last. The pieces then take their places by number.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from quarry.llm.numbering import numbered
from quarry.llm.tables import read, texts_of
from quarry.llm.word_tokens import WordTokenizer
from quarry.session import stored

SEQUENCE_TOKENS = 4096
#: The id that ends each document.
END_ID = 1
TOKENIZER = "word_bpe_49k.json"

PIECE = "piece int, start long, length long, ids_crc32 long"


def exact_fill(counts: np.ndarray, gap: int) -> list[int]:
    """One, two or three available lengths that sum to ``gap``, with the longest first; empty if there are none."""
    if counts[gap]:
        return [gap]
    if found := _pair(counts, gap, gap):
        return found
    for first in np.flatnonzero(counts[: gap - 1])[::-1]:
        if 3 * first < gap:
            break
        counts[first] -= 1
        found = _pair(counts, gap - first, first)
        counts[first] += 1
        if found:
            return [int(first), *found]
    return []


def _pair(counts: np.ndarray, total: int, most: int) -> list[int]:
    """Two available lengths, neither over ``most``, that sum to ``total``."""
    low, high = (total + 1) // 2, min(total - 1, most)
    if high < low:
        return []
    here = counts[low : high + 1] > 0
    here &= counts[total - high : total - low + 1][::-1] > 0
    if 2 * low == total and counts[low] < 2:
        here[0] = False
    found = np.flatnonzero(here)
    return [low + int(found[-1]), total - low - int(found[-1])] if len(found) else []


def combinations_of_lengths(pieces: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Lengths that share a sequence, and how many sequences hold them, until all pieces are placed."""
    counts = np.zeros(capacity + 1, np.int64)
    for length, number in pieces.items():
        counts[length] = number
    made = []
    while len(left := np.flatnonzero(counts)):
        lengths, gap = [int(left[-1])], capacity - int(left[-1])
        counts[lengths[0]] -= 1
        while gap:
            if fill := exact_fill(counts, gap):
                lengths += fill
                counts -= np.bincount(fill, minlength=capacity + 1)
                break
            fitting = np.flatnonzero(counts[: gap + 1])
            if not len(fitting):
                break
            lengths.append(int(fitting[-1]))
            counts[lengths[-1]] -= 1
            gap -= lengths[-1]
        uses = Counter(lengths)
        times = min(int(counts[length]) // number for length, number in uses.items())
        for length, number in uses.items():
            counts[length] -= times * number
        made.append((lengths, times + 1))
    return made


def pack(pieces: DataFrame, order: list[str], capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows of a ``length`` between 1 and ``capacity``.

    The rows of a sequence lie one after another from offset 0. ``order`` names
    columns that tell rows apart, so that reruns agree.
    """
    made = combinations_of_lengths({r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}, capacity)
    slots: dict[int, list[tuple[int, int, int]]] = {}
    taken: Counter = Counter()
    sequence = 0
    for lengths, times in made:
        offset = 0
        for length in lengths:
            slots.setdefault(length, []).append((taken[length], sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    places = {length: np.array(found, np.int64).T for length, found in slots.items()}
    shared = pieces.sparkSession.sparkContext.broadcast(places)
    columns = pieces.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, numbers = (batch.column(name).to_numpy() for name in ("length", "number"))
            sequences, offsets = np.empty_like(lengths), np.empty_like(lengths)
            for length in np.unique(lengths):
                first, sequence, offset = shared.value[length]
                rows = lengths == length
                slot = np.searchsorted(first, numbers[rows], "right") - 1
                sequences[rows] = sequence[slot] + numbers[rows] - first[slot]
                offsets[rows] = offset[slot]
            added = [pa.array(sequences), pa.array(offsets)]
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, columns), *added], [*columns, "sequence_id", "offset"]
            )

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return numbered(pieces, ["length"], order, "number").mapInArrow(run, f"{fields}, sequence_id long, offset long")


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``doc_id`` and one row for each piece of at most ``capacity`` tokens, with its checksum."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = WordTokenizer(tokenizer).encode
        end = END_ID.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts_of(batch)):
                ids = encode(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            if rows:
                doc_ids, piece, start, length, crc = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(doc_ids, batch.schema.field("doc_id").type),
                        pa.array(piece, pa.int32()),
                        *(pa.array(values, pa.int64()) for values in (start, length, crc)),
                    ],
                    ["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, {PIECE}")


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """The place of every document's tokens in sequences of at most ``capacity`` tokens.

    A document is its token ids and an end id, so a null or empty text has length
    1. Only documents longer than a sequence are cut. Rows that repeat a document
    are packed as often as they occur. ``tokenizer`` is the path of a tokenizer
    file, by default the word-level one of the folder in ``TOKENIZER_DIR``.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    pieces = stored(token_pieces(docs, path, capacity), "pieces")
    return pack(pieces, ["doc_id", "piece", "ids_crc32"], capacity)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of 4096 tokens."""
    return pack_documents(read(spark, folder, "documents"))

"""Passages that a corpus repeats, found to the byte and cut out.

Every string of 200 bytes has a key: the smallest hash among its 32-byte substrings.
Neighbouring strings mostly take it from the same place, so texts fall into segments
of one key, and equal strings lie in segments of equal keys. Keys seen once are done with. Segments
that are wholly equal are repeats as they stand. The others of a key meet in one
task. It leaves out those that share too little around the key for a repeat, builds a
Burrows-Wheeler transform of the rest and keeps its runs: where a
run starts or ends, the match with the neighbouring suffix is measured. Between
these samples a match only loses its first byte from one position to the next, so
they give the longest match at every position, and those of 200 bytes or more
are marked.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import groups_of, meeting_groups, read, with_row_keys
from quarry.session import stored

MIN_BYTES = 200
#: Bytes of the substrings that give a string its key; a power of two.
KEY_BYTES = 32
#: Longer texts are cut part by part; a power of two.
PART_BYTES = 1 << 22
#: A key with more segments than this is refined by a second one.
CROWDED = 4096
#: Most segments of a key in one block, and the least that a task indexes at a time.
BLOCK_ROWS = 4096
INDEX_ROWS = 1024
#: Bytes from one stretch around a key to the next; a stretch is as much shorter than a repeat.
STRETCH_STEP = (MIN_BYTES - KEY_BYTES) // 8

_LETTERS = np.random.default_rng(8).integers(0, 1 << 63, (2, 256), np.uint64) * np.uint64(2) + np.uint64(1)


def cut(data: bytes, order: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and keys of the segments of a text; none if it is shorter than 200 bytes.

    ``order`` chooses one of two independent hashes.
    """
    if len(data) < MIN_BYTES:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),)
    if len(data) > PART_BYTES:
        step = PART_BYTES - MIN_BYTES + 1
        parts = [(at, *cut(data[at : at + PART_BYTES], order)) for at in range(0, len(data) - MIN_BYTES + 1, step)]
        return tuple(np.concatenate(side) for side in zip(*((a + at, b + at, keys) for at, a, b, keys in parts)))
    hashes = _hashes(data, order)
    # The smallest hash and, in the low bits, its first place.
    least = (hashes & ~np.uint64(PART_BYTES - 1)) | np.arange(len(hashes), dtype=np.uint64)
    window, size = MIN_BYTES - KEY_BYTES + 1, 1
    while 2 * size <= window:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    if size < window:
        least = np.minimum(least[: size - window], least[window - size :])
    starts = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
    ends = np.concatenate([starts[1:], [len(least)]]) + MIN_BYTES - 1
    return starts, ends, hashes[least[starts] & np.uint64(PART_BYTES - 1)]


def _hashes(data: bytes, order: int = 0) -> np.ndarray:
    """A hash of the 32 bytes from each place on."""
    hashes = _LETTERS[order][np.frombuffer(data, np.uint8)]
    size = 1
    while size < KEY_BYTES:
        hashes = (hashes[:-size] * np.uint64(0x9E3779B97F4A7C15)) ^ (hashes[:-size] >> np.uint64(29)) ^ hashes[size:]
        size *= 2
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    hashes ^= hashes >> np.uint64(32)
    return hashes


def may_match(segments: list[bytes], keys: np.ndarray) -> np.ndarray:
    """Which segments can have a string of 200 bytes in common with another one of their key.

    Most segments of a key share little more than its 32 bytes, and need no index. A common
    string holds these bytes at the same place in both segments. Wherever that is, it also
    holds one of eight stretches of 179 bytes around them, so others than those that share a
    stretch are out.
    """
    sizes = np.array([len(segment) for segment in segments])
    owner = np.repeat(np.arange(len(segments)), sizes)
    hashes = _hashes(b"".join(segments))
    found = np.flatnonzero(hashes == keys.view(np.uint64)[owner[: len(hashes)]])
    # The key was taken from the first place that has its hash.
    _, first = np.unique(owner[found], return_index=True)
    places = (found[first] - (np.cumsum(sizes) - sizes)).tolist()
    kept = np.zeros(len(segments), bool)
    size = MIN_BYTES - STRETCH_STEP
    for before in range(0, MIN_BYTES - KEY_BYTES, STRETCH_STEP):
        stretches = [segment[max(place - before, 0) : place - before + size] for segment, place in zip(segments, places)]
        times = Counter(stretches)
        kept |= [len(stretch) == size and times[stretch] > 1 for stretch in stretches]
    return kept


def long_matches(segments: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Segment numbers, starts and lengths of matches of at least 200 bytes between the segments.

    Together they cover every byte of a 200-byte string that starts at two places.
    """
    # Places and ranks take 32 bits each; a group of segments is far smaller than 2 GB.
    ends = np.cumsum([len(segment) + 1 for segment in segments])
    text = np.frombuffer(b"\xff".join(segments) + b"\xff" + bytes(8), np.uint8)
    total = int(ends[-1])
    owner = np.repeat(np.arange(len(segments), dtype=np.int32), np.diff([0, *ends]))
    left = ends.astype(np.int32)[owner] - np.arange(total, dtype=np.int32)  # bytes to the end of the segment, its end sign included
    # Rank by eight bytes; what lies behind an end sign does not count, and equal tails go by segment.
    words = np.zeros(total, np.uint64)
    for n in range(8):
        words |= np.where(n < left, text[n : total + n], 0).astype(np.uint64) << np.uint64(8 * (7 - n))
    rank = _ranks(words)
    near_end = left <= 8
    levels, size = [_ranks(rank.astype(np.int64) * (len(segments) + 1) + np.where(near_end, owner + 1, 0))], 8
    while size < int(np.diff([0, *ends]).max()):
        follow = np.where(left > size, levels[-1][np.minimum(np.arange(total) + size, total - 1)] + 1, 0)
        levels.append(_ranks(levels[-1].astype(np.int64) * (total + 1) + follow))
        size *= 2
    del words
    order = np.empty(total, np.int32)
    order[levels[-1]] = np.arange(total, dtype=np.int32)
    # The transform; the signs before segment starts are all different.
    before = text[order - 1].astype(np.int64)
    first = np.flatnonzero(left[order] == np.diff([0, *ends])[owner[order]])
    before[first] = 256 + np.arange(len(first))
    edge = np.flatnonzero(before[1:] != before[:-1]) + 1
    # Both sides of each run boundary, measured against the suffix across it.
    at, other = np.concatenate([order[edge], order[edge - 1]]), np.concatenate([order[edge - 1], order[edge]])
    length = np.zeros(len(at), np.int64)
    alive = np.minimum(left[at], left[other]) > MIN_BYTES
    at, other, length = at[alive], other[alive], length[alive]
    for level, ranks in reversed(list(enumerate(levels))):
        step = 8 << level
        same = (np.minimum(left[at], left[other]) - length > step) & (
            ranks[np.minimum(at + length, total - 1)] == ranks[np.minimum(other + length, total - 1)]
        )
        length[same] += step
    for _ in range(8):
        inside = np.minimum(left[at], left[other]) - 1 > length
        length += inside & (text[at + length] == text[other + length])
    found = length >= MIN_BYTES
    at, length = at[found], length[found]
    numbers = owner[at]
    return numbers, at - np.concatenate([[0], ends[:-1]])[numbers], length


def _ranks(values: np.ndarray) -> np.ndarray:
    """Numbers from 0 in the order of the values, equal for equal values."""
    order = np.argsort(values)
    ordered = values[order]
    ranks = np.empty(len(values), np.int32)
    ranks[order] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
    return ranks


def _segments(texts: DataFrame) -> DataFrame:
    """``key``, ``content`` (a hash of the bytes), ``doc_id``, ``text_id``, ``start``, ``size`` of all segments."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for row, data in enumerate(batch.column("text").cast(pa.binary()).to_pylist()):
                starts, ends, keys = cut(data)
                if len(starts):
                    digest = xxhash.xxh3_64_intdigest
                    content = [digest(data[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
                    parts.append((keys, np.array(content, np.uint64), np.full(len(keys), row), starts, ends - starts))
            if parts:
                keys, content, rows, starts, sizes = map(np.concatenate, zip(*parts))
                names = [batch.column(name).take(pa.array(rows)) for name in ("doc_id", "text_id")]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.view(np.int64)), pa.array(content.view(np.int64)), *names, pa.array(starts.astype(np.int32)), pa.array(sizes.astype(np.int32))],
                    ["key", "content", "doc_id", "text_id", "start", "size"],
                )

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(run, f"key long, content long, doc_id {kind}, text_id long, start int, size int")


def _cut_out(rows: DataFrame, kind: str) -> DataFrame:
    """The bytes of the listed segments; those of crowded keys are cut again by a second key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = []
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            for doc_id, text_id, data, wanted in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text_id")), texts, batch.column("wanted").to_pylist()):
                for part in wanted:
                    start, key = part["start"], part["key"]
                    segment = data[start : start + part["size"]]
                    if not part["crowded"]:
                        made.append((key, 0, doc_id, text_id, start, part["single"], segment))
                        continue
                    starts, ends, keys = cut(segment, 1)
                    made += [
                        (key, second, doc_id, text_id, start + a, part["single"], segment[a:b])
                        for a, b, second in zip(starts.tolist(), ends.tolist(), keys.view(np.int64).tolist())
                    ]
            if made:
                key, second, doc_id, text_id, start, single, segment = zip(*made)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key, pa.int64()), pa.array(second, pa.int64()), pa.array(doc_id, batch.schema.field("doc_id").type), pa.array(text_id, pa.int64()), pa.array(start, pa.int32()), pa.array(single), pa.array(segment, pa.binary())],
                    ["key", "second", "doc_id", "text_id", "start", "single", "segment"],
                )

    return rows.mapInArrow(run, f"key long, second long, doc_id {kind}, text_id long, start int, single boolean, segment binary")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_id``, ``start``, ``size`` of byte spans that cover all repeats.

    Spans may overlap. A row is known by its id and a hash of its text, so rows
    that repeat both are copies of each other and have the same spans.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = _identified(docs)
    segments = _segments(texts)
    often = segments.groupBy("key").agg(F.count("*").alias("seen")).where("seen > 1").select("key")
    repeated = stored(segments.join(often, "key"), "segments")
    place = F.struct("doc_id", "text_id", "start", "size")
    contents = stored(repeated.groupBy("key", "content").agg(F.count("*").alias("copies"), F.min(place).alias("first")), "contents")
    keys = contents.groupBy("key").agg(F.count("*").alias("contents")).where("contents > 1")

    wanted = F.struct("key", "first.start", "first.size", (F.col("copies") == 1).alias("single"), (F.col("contents") > CROWDED).alias("crowded"))
    by_text = (
        contents.join(keys, "key")
        .groupBy(F.col("first.doc_id").alias("doc_id"), F.col("first.text_id").alias("text_id"))
        .agg(F.collect_list(wanted).alias("wanted"))
    )
    cut_out = stored(_cut_out(texts.dropDuplicates(["doc_id", "text_id"]).join(by_text, ["doc_id", "text_id"]), kind), "mixed-segments")
    groups = ["key", "second", "low", "high"]
    member = F.struct("doc_id", "text_id", "start")
    met = meeting_groups(cut_out.withColumn("member", F.xxhash64(member)), groups[:2], "member", BLOCK_ROWS)
    placed = met.select(*groups, "member", "doc_id", "text_id", "start", "single", "segment").repartition(*groups).sortWithinPartitions(*groups)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups_of(batches, groups, INDEX_ROWS):
            # A segment of a key with several blocks may have come more than once.
            _, once = np.unique(table.column("member").to_numpy(), return_index=True)
            table = table.take(pa.array(once))
            table = table.filter(pa.array(may_match(table.column("segment").to_pylist(), table.column("key").to_numpy())))
            if not table.num_rows:
                continue
            numbers, starts, sizes = long_matches(table.column("segment").to_pylist())
            single = table.column("single").to_numpy()[numbers]
            numbers, starts, sizes = numbers[single], starts[single], sizes[single]
            found = table.select(["doc_id", "text_id", "start"]).take(pa.array(numbers)).combine_chunks()
            begin = found.column("start").to_numpy() + starts
            for part in found.set_column(2, "start", pa.array(begin, pa.int32())).append_column("size", pa.array(sizes, pa.int32())).to_batches():
                yield part

    matched = placed.mapInArrow(index, f"doc_id {kind}, text_id long, start int, size int")
    whole = repeated.join(contents.where("copies > 1").select("key", "content"), ["key", "content"])
    return whole.select("doc_id", "text_id", "start", "size").unionByName(matched)


def _identified(docs: DataFrame) -> DataFrame:
    """``doc_id``, a hash of the text, and the text, a null as an empty one."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.xxhash64(text).alias("text_id"), text.alias("text"))


def merged(spans: list[dict]) -> list[tuple[int, int]]:
    """Starts and ends of the maximal runs that overlapping or touching spans cover."""
    runs: list[list[int]] = []
    for start, end in sorted((span["start"], span["start"] + span["size"]) for span in spans):
        if runs and start <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], end)
        else:
            runs.append([start, end])
    return [tuple(run) for run in runs]


def without(data: bytes, runs: list[tuple[int, int]]) -> bytes:
    """The bytes outside the runs."""
    edges = [0, *(edge for run in runs for edge in run), len(data)]
    return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))


def _with_spans(docs: DataFrame) -> DataFrame:
    """The rows with the list of their spans, null if there are none."""
    known = docs.withColumn("_text_id", F.xxhash64(F.coalesce("text", F.lit(""))))
    spans = (
        repeated_spans(docs)
        .groupBy("doc_id", F.col("text_id").alias("_text_id"))
        .agg(F.collect_set(F.struct("start", "size")).alias("_spans"))
    )
    return known.join(spans, ["doc_id", "_text_id"], "left")


def removal_report(docs: DataFrame) -> DataFrame:
    """What is cut from each document, and a checksum of what stays.

    Each byte that a 200-byte string covers goes if the string also starts anywhere
    else, in the same text or another. Null and short texts lose nothing.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("_spans").to_pylist()):
                data, runs = (text or "").encode(), merged(spans or [])
                kept = without(data, runs)
                rows.append((len(data), len(data) - len(kept), len(runs), hashlib.sha256(kept).hexdigest()))
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, zip(*rows))], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    rows = _with_spans(docs.select("doc_id", "text")).select("doc_id", "text", "_spans")
    return rows.mapInArrow(run, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """The documents without repeated passages, all columns kept.

    Characters that lose some of their bytes go whole. A null text stays null.
    """

    @F.pandas_udf("string")
    def rest(text: pd.Series, spans: pd.Series) -> pd.Series:
        kept = [t if t is None or s is None else without(t.encode(), merged(s)).decode(errors="ignore") for t, s in zip(text, spans)]
        return pd.Series(kept, dtype=object)

    # Spans are joined by id, which may be null; the row key stands in for it.
    rows = with_row_keys(docs).withColumnRenamed("doc_id", "_doc_id").withColumnRenamed("_row", "doc_id")
    cleaned = _with_spans(rows).withColumn("text", rest("text", "_spans"))
    return cleaned.drop("doc_id").withColumnRenamed("_doc_id", "doc_id").select(docs.columns)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What all documents lose when repeated passages are cut out."""
    return removal_report(read(spark, folder, "documents"))

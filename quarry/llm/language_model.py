"""Scores texts by an n-gram language model of the corpus.

Every word, pair and triple of words counts, however rare. The model is a trie cut into
shards. A pair of words is one node, dealt to a shard by its hash, so the many
successors of a common word spread over all shards; the words seen after a pair are its
children. Each level lists its entries as rising numbers in Elias-Fano form. On the level
of triples the unary part holds the pointers from each pair to its children, and a word
is sought among the children of its context alone.

Texts are read in groups. A group sends each of its sequences once, with how often its
training texts hold it. The shard adds up what all groups counted, builds its part of the
trie, and answers with the exact counts of words, the rounded counts of pairs and the
rounded probabilities of triples. A word's probability after its context mixes that of
the longer sequence with the one after the shorter context.
"""

from __future__ import annotations

import tempfile
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import group_starts, groups_of, read
from quarry.session import stored

#: Occurrences that a shorter context counts for.
SMOOTHING = 20.0
#: Bytes of text that are counted and scored together, and that a shard holds the sequences of.
GROUP_BYTES, SHARD_BYTES = 12_000_000, 16_000_000
#: Bits of a hash that tell words or pairs in a shard apart, and words after the same pair.
NODE_BITS, CHILD_BITS = 40, 24
#: Steps of rounded logarithms for each factor of e.
STEPS = 1500
#: Words that a worker remembers; beyond that it starts afresh.
REMEMBERED = 300_000
#: The token that ends each text, which no word can be.
END = b"\n"

GROUP = "sizes binary, trained binary, texts binary"
ASKED = "words binary, word_counts binary, pairs binary, pair_counts binary, children binary, triples binary, triple_counts binary"
ANSWER = "words binary, pairs binary, triples binary, tokens long, different long"


class Words(dict):
    """A worker's numbers for the words it has met, and a 64-bit hash of each."""

    def __init__(self) -> None:
        self._forget()

    def _forget(self) -> None:
        self.clear()
        self.found = array("Q")

    def __missing__(self, word: bytes) -> int:
        self.found.append(xxhash.xxh3_64_intdigest(word))
        number = self[word] = len(self)
        return number

    def read(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The hashes of all words, each text followed by an end, and the place of each end."""
        if len(self) > REMEMBERED:
            self._forget()
        numbers, ends, number = array("i"), [], self.__getitem__
        for text in texts:
            numbers.extend(map(number, text.lower().split()))
            ends.append(len(numbers))
            numbers.append(number(END))
        return np.array(self.found, np.uint64)[np.frombuffer(numbers, np.int32)], np.array(ends)


class RisingNumbers:
    """Different numbers in rising order in Elias-Fano form: low bits as they are, high bits in unary.

    Numbers with equal high bits form a run, which a search never leaves. If ``low_bits``
    is given, a run is what shares all bits above those.
    """

    def __init__(self, numbers: np.ndarray, bits: int, low_bits: int | None = None) -> None:
        self.size = len(numbers)
        self.shift = max(0, bits - max(1, self.size).bit_length()) if low_bits is None else low_bits
        self.low = (numbers & ((1 << self.shift) - 1)).astype(np.uint32 if self.shift <= 32 else np.uint64)
        high = numbers >> self.shift
        signs = np.zeros(self.size + (1 << max(0, bits - self.shift)) + 1, bool)
        signs[high + np.arange(self.size)] = True
        self.high = np.packbits(signs)

    def opened(self) -> RisingNumbers:
        """Ready for searches: the low bits mapped from a file, and the start of each run."""
        with tempfile.TemporaryFile() as file:
            file.write(self.low.tobytes() or bytes(8))
            file.flush()
            self.low = np.memmap(file, self.low.dtype, "r")
        ends = np.flatnonzero(np.unpackbits(self.high) == 0)
        self.starts = np.concatenate([[0], ends - np.arange(len(ends))]).astype(np.int32)
        return self

    def find(self, numbers: np.ndarray) -> np.ndarray:
        """The place of each number, or -1; negative numbers are never found."""
        places = np.full(len(numbers), -1, np.int64)
        open_rows = np.flatnonzero(numbers >= 0)
        wanted = (numbers[open_rows] & ((1 << self.shift) - 1)).astype(self.low.dtype)
        run = numbers[open_rows] >> self.shift
        first, last = self.starts[run].astype(np.int64), self.starts[run + 1].astype(np.int64)
        while len(open_rows):
            inside = first < last
            open_rows, wanted, first, last = open_rows[inside], wanted[inside], first[inside], last[inside]
            middle = (first + last) // 2
            value = self.low[middle]
            hit = value == wanted
            places[open_rows[hit]] = middle[hit]
            below = value < wanted
            first, last = np.where(below, middle + 1, first), np.where(below, last, middle)
            open_rows, wanted, first, last = open_rows[~hit], wanted[~hit], first[~hit], last[~hit]
        return places


class Sequences:
    """The different words, pairs and triples of some texts, and which of them ends at each token.

    Words and pairs are ordered by shard. Triples are ordered by their pair, then by the
    last word. A text starts after an end, and no triple reaches into the text before.
    """

    def __init__(self, hashes: np.ndarray, ends: np.ndarray, shards: int) -> None:
        both = (np.roll(hashes, 1) ^ np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xD6E8FEB86659FD93) + hashes
        both = (both ^ (both >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
        self.words, self.word_at = np.unique(_dealt(hashes, shards), return_inverse=True)
        self.pairs, self.pair_at = np.unique(_dealt(both ^ (both >> np.uint64(29)), shards), return_inverse=True)
        self.inner = np.ones(len(hashes), bool)
        self.inner[np.concatenate([[0], ends[:-1] + 1])] = False
        last = (hashes & np.uint64((1 << CHILD_BITS) - 1)).astype(np.int64)
        self.triples, self.triple_at = np.unique((np.roll(self.pair_at, 1) << CHILD_BITS | last)[self.inner], return_inverse=True)


class Trie:
    """One shard's words, pairs and triples that occur in training texts.

    Takes the sequences as asked for, which may repeat, with counts to be added up.
    Triples are given by the place of their pair among the asked pairs and by their last word.
    """

    def __init__(self, words: tuple, pairs: tuple, triples: tuple) -> None:
        self.words, self.word_counts = _summed(*words)
        self.word_level = RisingNumbers(self.words, NODE_BITS).opened()
        nodes, self.pair_counts = _summed(*pairs)
        self.pair_level = RisingNumbers(nodes, NODE_BITS).opened()
        self.pair_places = self.pair_level.find(pairs[0])
        children, counts = _summed(self._child(*triples[:2]), triples[2])
        self.triple_level = RisingNumbers(children, CHILD_BITS + len(nodes).bit_length(), CHILD_BITS).opened()
        shares = counts / (self.pair_counts[children >> CHILD_BITS] + SMOOTHING)
        self.shares = rounded(1 / shares)

    def _child(self, asked_pair: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The number of a triple below its pair; negative if training texts lack the pair."""
        return self.pair_places[asked_pair] << CHILD_BITS | last

    def answers(self, words: np.ndarray, asked_pair: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Counts of words, rounded counts of the pairs, rounded shares of triples; 0 where unseen."""
        return (
            np.append(self.word_counts, 0)[self.word_level.find(words)],
            np.append(rounded(self.pair_counts), 0)[self.pair_places],
            np.append(self.shares, 0)[self.triple_level.find(self._child(asked_pair, last))],
        )


def _dealt(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Shard and number in it of each hash, as one number."""
    shard = (hashes >> np.uint64(NODE_BITS)) % np.uint64(shards)
    return (shard << np.uint64(NODE_BITS) | hashes & np.uint64((1 << NODE_BITS) - 1)).astype(np.int64)


def _summed(numbers: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different numbers that have a count, and their counts added up."""
    counted = np.flatnonzero(counts)
    different, place = np.unique(numbers[counted], return_inverse=True)
    return different, np.bincount(place, counts[counted], len(different)).astype(np.int64)


def rounded(values: np.ndarray) -> np.ndarray:
    """Logarithms of values from 1 on in whole steps, starting at 1."""
    return np.rint(np.log(values) * STEPS).astype(np.int64) + 1


def restored(codes: np.ndarray) -> np.ndarray:
    """The values behind rounded logarithms; 0 for a 0."""
    return np.where(codes > 0, np.exp((codes - 1) / STEPS), 0.0)


def packed(numbers: np.ndarray) -> bytes:
    """Whole numbers from 0 on, compressed byte by byte: all lowest bytes first."""
    width = max(1, (int(numbers.max(initial=0)).bit_length() + 7) // 8)
    planes = numbers.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :width].T
    return bytes([width]) + zstandard.compress(planes.tobytes(), 1)


def unpacked(data: bytes) -> np.ndarray:
    """The numbers of ``packed``."""
    planes = np.frombuffer(zstandard.decompress(data[1:]), np.uint8).reshape(data[0], -1)
    numbers = np.zeros((planes.shape[1], 8), np.uint8)
    numbers[:, : data[0]] = planes.T
    return numbers.view("<i8")[:, 0]


def log_shares(alone: np.ndarray, before: np.ndarray, pairs: np.ndarray, pairs_before: np.ndarray, triples: np.ndarray, inner: np.ndarray) -> np.ndarray:
    """Logarithms of each word's probability after its context.

    Takes each word's probability ``alone``, the counts of the word ``before`` it and of
    the pair that it ends, and, for the ``inner`` words, which have two before them, the
    count of the pair before and the share of the triple.
    """
    share = (pairs + SMOOTHING * alone) / (before + SMOOTHING)
    share[inner] = triples + SMOOTHING * share[inner] / (pairs_before + SMOOTHING)
    return np.log10(share)


def _grouped(docs: DataFrame, trained_on: Column) -> DataFrame:
    """The texts in stored groups of bounded size, one row each, with the ids as a list."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = docs.select(F.monotonically_increasing_id().alias("part"), "doc_id", text.alias("text"), F.coalesce(trained_on, F.lit(False)).alias("trained"))

    def group(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        texts = table.column("text").to_pylist()
        ids = table.column("doc_id").combine_chunks()
        columns = {
            "part": table.column("part")[:1].combine_chunks(),
            "doc_ids": pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
            "bytes": [sum(map(len, texts))],
            "sizes": [packed(np.array([len(text) for text in texts]))],
            "trained": [packed(table.column("trained").to_numpy())],
            "texts": [zstandard.compress(b"".join(texts))],
        }
        return pa.RecordBatch.from_pydict(columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            lengths = np.array([len(text) for text in batch.column("text").to_pylist()], np.int64)
            start = 0
            while start < len(lengths):
                count = max(0 if held else 1, int(np.searchsorted(lengths[start:].cumsum(), GROUP_BYTES - size, "right")))
                held += [batch.slice(start, count)] if count else []
                size += int(lengths[start : start + count].sum())
                start += count
                if start < len(lengths):
                    yield group(held)
                    held, size = [], 0
        if held:
            yield group(held)

    return stored(rows.mapInArrow(run, f"part long, doc_ids array<{kind}>, bytes long, {GROUP}"), "text-groups")


def _read_group(words: Words, sizes: bytes, texts: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The word hashes and ends of a stored group."""
    ends, joined = unpacked(sizes).cumsum().tolist(), zstandard.decompress(texts)
    return words.read([joined[start:end] for start, end in zip([0, *ends], ends)])


def _asked(groups: DataFrame, shards: int) -> DataFrame:
    """The different sequences of each group by shard, with their counts in its training texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Words()
        for row in (batch.slice(n, 1).to_pylist()[0] for batch in batches for n in range(batch.num_rows)):
            hashes, ends = _read_group(words, row["sizes"], row["texts"])
            trained = np.repeat(unpacked(row["trained"]), np.diff(ends, prepend=-1))
            own = Sequences(hashes, ends, shards)
            word_counts, pair_counts = (np.bincount(at, trained).astype(np.int64) for at in (own.word_at, own.pair_at))
            triple_counts = np.bincount(own.triple_at, trained[own.inner], len(own.triples)).astype(np.int64)
            children = np.bincount(own.triples >> CHILD_BITS, minlength=len(own.pairs))
            bounds = np.arange(shards + 1) << NODE_BITS
            word_edges, pair_edges = np.searchsorted(own.words, bounds), np.searchsorted(own.pairs, bounds)
            triple_edges = np.searchsorted(own.triples, pair_edges << CHILD_BITS)
            node, child = (1 << NODE_BITS) - 1, (1 << CHILD_BITS) - 1
            for shard in range(shards):
                w, p, t = (slice(edges[shard], edges[shard + 1]) for edges in (word_edges, pair_edges, triple_edges))
                parts = [own.words[w] & node, word_counts[w], own.pairs[p] & node, pair_counts[p], children[p], own.triples[t] & child, triple_counts[t]]
                columns = [[row["part"]], [shard], *([packed(part)] for part in parts)]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["part", "shard", *(field.split()[0] for field in ASKED.split(", "))])

    return groups.select("part", "sizes", "trained", "texts").mapInArrow(run, f"part long, shard long, {ASKED}")


def _answered(asked: DataFrame) -> DataFrame:
    """What each shard knows of the sequences that each group asked for, in the same order.

    Each row also tells how many training ``tokens`` and ``different`` words the shard holds.
    """
    placed = asked.repartition("shard").sortWithinPartitions("shard")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups_of(batches, ["shard"]):
            starts = group_starts(table, ["shard"])
            for start, end in zip(starts, [*starts[1:], table.num_rows]):
                yield from _answers(table.slice(start, end - start)).to_batches()

    return placed.mapInArrow(run, f"part long, shard long, {ANSWER}")


def _answers(rows: pa.Table) -> pa.Table:
    """The answers of one shard to all groups."""

    def column(name: str) -> tuple[np.ndarray, np.ndarray]:
        parts = [unpacked(value.as_py()) for value in rows.column(name)]
        return np.concatenate(parts), np.cumsum([len(part) for part in parts])[:-1]

    (words, word_cuts), (pairs, pair_cuts), (last, triple_cuts) = map(column, ("words", "pairs", "triples"))
    asked_pair = np.repeat(np.arange(len(pairs)), column("children")[0])
    trie = Trie((words, column("word_counts")[0]), (pairs, column("pair_counts")[0]), (asked_pair, last, column("triple_counts")[0]))
    found = zip(trie.answers(words, asked_pair, last), (word_cuts, pair_cuts, triple_cuts))
    columns = [pa.array([packed(part) for part in np.split(values, cuts)], pa.binary()) for values, cuts in found]
    totals = [pa.array([int(total)] * rows.num_rows) for total in (trie.word_counts.sum(), len(trie.words))]
    return pa.table([rows.column("part"), rows.column("shard"), *columns, *totals], ["part", "shard", *(field.split()[0] for field in ANSWER.split(", "))])


def score_texts(docs: DataFrame, trained_on: Column) -> DataFrame:
    """Score every text by a model of the rows for which ``trained_on`` holds.

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (those seen in
    training), ``train_tokens``, ``base_score`` (add-one log10 probability) and ``score``
    (that of the model, whose counts and probabilities are rounded to a thousandth). A null
    text counts as empty. Rows that repeat are scored one by one.
    """
    groups = _grouped(docs, trained_on)
    shards = (groups.agg(F.sum("bytes")).first()[0] or 0) // SHARD_BYTES + 1
    # Groups and the answers to them meet, each group before its answers in the order of shards.
    own = groups.select("part", F.lit(-1).cast("long").alias("shard"), "doc_ids", "sizes", "texts")
    together = own.unionByName(_answered(_asked(groups, shards)), allowMissingColumns=True).repartition("part").sortWithinPartitions("part", "shard")
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Words()
        for table in groups_of(batches, ["part"]):
            starts = group_starts(table, ["part"])
            for start, end in zip(starts, [*starts[1:], table.num_rows]):
                yield from _scores(words, table.slice(start, end - start), shards).to_batches()

    return together.mapInArrow(run, f"doc_id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def _scores(words: Words, rows: pa.Table, shards: int) -> pa.Table:
    """The scores of one group, whose first row holds its texts and the others the answers."""
    hashes, ends = _read_group(words, rows.column("sizes")[0].as_py(), rows.column("texts")[0].as_py())
    own, answers = Sequences(hashes, ends, shards), rows.slice(1)
    counts, pairs, triples = (np.concatenate([unpacked(value.as_py()) for value in answers.column(name)]) for name in ("words", "pairs", "triples"))
    tokens, different = (int(answers.column(name).to_numpy().sum()) for name in ("tokens", "different"))
    counts, pairs = counts[own.word_at], restored(pairs)[own.pair_at]
    # A share was rounded as its inverse.
    shares = np.divide(1, restored(triples), where=triples > 0, out=np.zeros(len(triples)))[own.triple_at]
    alone = (counts + 1) / (tokens + different + 1)
    logs = log_shares(alone, np.roll(counts, 1), pairs, np.roll(pairs, 1)[own.inner], shares, own.inner)
    sizes = np.diff(ends, prepend=-1)
    row = np.repeat(np.arange(len(sizes)), sizes)
    known = np.bincount(row, counts > 0).astype(np.int64)
    ids = rows.column("doc_ids").combine_chunks()[:1].flatten()
    found = [sizes, known, np.full(len(sizes), tokens), np.bincount(row, np.log10(alone)), np.bincount(row, logs)]
    return pa.table([ids, *map(pa.array, found)], ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The scores of all documents, learnt from the six sevenths that are not held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scores = score_texts(read(spark, folder, "documents").select("doc_id", "text"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")

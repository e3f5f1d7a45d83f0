"""Toxicity scores from the nearest labelled examples.

Documents are compared by TF-IDF cosine on telling word starts: those that labelled
examples show mostly in toxic texts. Starts rather than words let inflected forms
count alike. Examples with equal vectors are held once, with their votes. They lie in
an inverted index whose postings are cut into blocks with the largest weight of
each, so a search skips the blocks that cannot reach the nearest found so far
and is still exact.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import map_batches, read, texts_of
from quarry.session import stored

#: Labelled examples that the index is fitted on at most, chosen by a hash of their ids.
MAX_EXAMPLES = 16_000
#: Lengths of the word starts that are weighed, beside whole words.
STARTS = range(3, 9)
#: Least log-likelihood ratio of a start with the toxic label.
MIN_EVIDENCE = 25.0
NEIGHBOURS = 10
PRIOR_VOTES = 2
BLOCK = 64
THRESHOLD = 0.5

WORD = re.compile(r"\w+")


def word_starts(text: str) -> set[str]:
    """The words of a text and their starts, in lower case."""
    words = set(WORD.findall(text.lower()))
    return words.union(word[:size] for size in STARTS for word in words if len(word) > size)


def evidence(toxic: int, seen: int, all_toxic: int, examples: int) -> float:
    """The log-likelihood ratio of a term seen in ``seen`` examples, ``toxic`` of them toxic."""

    def term(*cells: int) -> float:
        return sum(cell * math.log(cell / sum(cells)) for cell in cells if cell)

    rest, clean = all_toxic - toxic, examples - all_toxic
    table = term(toxic, seen - toxic, rest, clean - seen + toxic)
    return 2 * (table - term(seen, examples - seen) - term(all_toxic, clean))


class Terms:
    """Counts of chosen word starts in a text, found in one pass."""

    def __init__(self, starts: list[str]) -> None:
        self.machine = ahocorasick.Automaton()
        for number, start in enumerate(starts):
            self.machine.add_word(start, (number, len(start)))
        if starts:
            self.machine.make_automaton()
        self.any = bool(starts)

    def counts(self, text: str) -> tuple[tuple[int, int], ...]:
        """Term numbers and counts in order."""
        if not self.any:
            return ()
        text = text.lower()
        found: Counter = Counter()
        for end, (number, size) in self.machine.iter(text):
            before = text[end - size] if end >= size else " "
            if not (before.isalnum() or before == "_"):
                found[number] += 1
        return tuple(sorted(found.items()))


class Examples:
    """Labelled examples in a block-max inverted index."""

    def __init__(self, examples: list[tuple[tuple[tuple[int, int], ...], int, int, int]], terms: int) -> None:
        """Takes term counts, number of examples with them, number of toxic ones and an id."""
        none = [e for e in examples if not e[0]]
        examples = sorted(e for e in examples if e[0])
        self.seen = np.array([e[1] for e in examples], float)
        self.toxic = np.array([e[2] for e in examples], float)
        self.ids = [e[3] for e in examples]
        everything = self.seen.sum() + sum(e[1] for e in none)
        self.share = (self.toxic.sum() + sum(e[2] for e in none)) / (everything + 1)
        self.share_without = (sum(e[2] for e in none) + self.share) / (sum(e[1] for e in none) + 1)
        with_term = np.zeros(terms)
        for counts, seen, _, _ in examples:
            with_term[[term for term, _ in counts]] += seen
        self.rarity = np.log((1 + everything) / (1 + with_term)) + 1
        self.blocks = -(-len(examples) // BLOCK)
        postings: list[list[tuple[int, float]]] = [[] for _ in range(terms)]
        for row, (counts, *_) in enumerate(examples):
            for term, weight in self.weights(counts):
                postings[term].append((row, weight))
        self.rows = [np.array([row for row, _ in p], np.int64) for p in postings]
        self.values = [np.array([weight for _, weight in p]) for p in postings]
        self.edges = [np.searchsorted(rows, np.arange(self.blocks + 1) * BLOCK) for rows in self.rows]
        self.most = np.zeros((terms, self.blocks))
        for term, (rows, values) in enumerate(zip(self.rows, self.values)):
            np.maximum.at(self.most[term], rows // BLOCK, values)

    def weights(self, counts: tuple[tuple[int, int], ...]) -> list[tuple[int, float]]:
        """TF-IDF weights of length one."""
        raw = [(1 + math.log(count)) * self.rarity[term] for term, count in counts]
        length = math.sqrt(sum(weight * weight for weight in raw))
        return [(term, weight / length) for (term, _), weight in zip(counts, raw)]

    def nearest(self, counts: tuple[tuple[int, int], ...], number: int = NEIGHBOURS) -> list[tuple[float, int]]:
        """Cosines and rows of the nearest examples with any term in common, ties to the first row."""
        query = self.weights(counts)
        bounds = sum(weight * self.most[term] for term, weight in query)
        best: list[tuple[float, int]] = []
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= 0 or len(best) == number and bounds[block] < -best[-1][0] - 1e-9:
                break
            cosines = np.zeros(BLOCK)
            for term, weight in query:
                at = slice(*self.edges[term][block : block + 2])
                cosines[self.rows[term][at] - block * BLOCK] += weight * self.values[term][at]
            found = np.flatnonzero(cosines)
            near = zip((-cosines[found].round(12)).tolist(), (found + block * BLOCK).tolist())
            best = sorted([*best, *near])[:number]
        return [(-negative, row) for negative, row in best]

    def score(self, counts: tuple[tuple[int, int], ...]) -> tuple[float, list[int]]:
        """The toxic share of the nearest examples, weighted by squared cosine, and their ids.

        The overall share counts as two more votes, so distant examples alone decide nothing.
        """
        near = self.nearest(counts) if counts else []
        if not near:
            return float(self.share_without), []
        rows = [row for _, row in near]
        weights = np.array([cosine for cosine, _ in near]) ** 2
        votes, toxic = weights @ self.seen[rows], weights @ self.toxic[rows]
        return float((toxic + PRIOR_VOTES * self.share) / (votes + PRIOR_VOTES)), [self.ids[row] for row in rows]


def telling_starts(examples: DataFrame) -> list[str]:
    """Word starts that at least half of their examples are toxic with, and significantly so.

    A start is left out if a shorter one tells as much.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, toxic = Counter(), Counter()
        for batch in batches:
            for text, label in zip(texts_of(batch), batch.column("toxic").to_pylist()):
                starts = word_starts(text)
                seen.update(starts)
                toxic.update(starts if label else ())
        rows = [(start, toxic[start], number) for start, number in seen.items()]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], ["start", "toxic", "seen"])

    # Clean examples count against a start wherever they lie, so every task sends all starts it sees.
    total, all_toxic = examples.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    likely = (
        examples.select("text", "toxic")
        .mapInArrow(run, "start string, toxic long, seen long")
        .groupBy("start")
        .agg(F.sum("toxic").alias("toxic"), F.sum("seen").alias("seen"))
        .where("toxic >= 4 and 2 * toxic >= seen")
        .collect()
    )
    found = {r["start"]: evidence(r["toxic"], r["seen"], all_toxic, total) for r in likely}
    return sorted(
        start
        for start, value in found.items()
        if value >= MIN_EVIDENCE and all(found.get(start[:size], 0) < value for size in STARTS if size < len(start))
    )


def fit(docs: DataFrame, labels: DataFrame) -> tuple[list[str], Examples]:
    """The telling word starts and the example index of labelled documents.

    ``labels`` holds ``doc_id`` and ``toxic`` (0 or 1; null rows are left out).
    At most ``MAX_EXAMPLES`` of them are used.
    """
    usable = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_EXAMPLES)
    examples = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "examples")
    starts = telling_starts(examples)

    def count(batch: pa.RecordBatch) -> dict:
        terms = Terms(starts)
        counts = [[n for pair in terms.counts(text) for n in pair] for text in texts_of(batch)]
        return {"counts": pa.array(counts, pa.list_(pa.int32())), "toxic": batch.column("toxic"), "doc_id": batch.column("doc_id")}

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = (
        map_batches(examples.select("text", "toxic", "doc_id"), count, f"counts array<int>, toxic int, doc_id {kind}")
        .groupBy("counts")
        .agg(F.count("*").alias("seen"), F.sum("toxic").alias("toxic"), F.min("doc_id").alias("doc_id"))
        .collect()
    )
    pairs = [(tuple(zip(r["counts"][::2], r["counts"][1::2])), r["seen"], r["toxic"], r["doc_id"]) for r in rows]
    return starts, Examples(pairs, len(starts))


def score(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``toxic_evidence`` (ids of the nearest examples) to each row.

    A null text counts as empty. A text without telling word starts gets the toxic share of the
    examples without any. Columns of these names are replaced. Without
    labels every score is 0.
    """
    starts, examples = fit(docs, labels)
    # Sent with the code of its class, which the workers may lack.
    shared = docs.sparkSession.sparkContext.broadcast(cloudpickle.dumps(examples))
    columns = [c for c in docs.columns if c not in ("toxicity", "toxic_evidence")]
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, vote = Terms(starts), lru_cache(maxsize=100_000)(cloudpickle.loads(shared.value).score)
        for batch in batches:
            found = [vote(terms.counts(text)) for text in texts_of(batch)]
            scores = pa.array([value for value, _ in found], pa.float64())
            near = pa.array([ids for _, ids in found], pa.list_(batch.schema.field("doc_id").type))
            yield pa.RecordBatch.from_arrays([*map(batch.column, columns), scores, near], [*columns, "toxicity", "toxic_evidence"])

    fields = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in columns)
    return docs.select(columns).mapInArrow(run, f"{fields}, toxicity double, toxic_evidence array<{id_type}>")


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Whether a document belongs to the fifth that no label is learnt from."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of all documents, learnt from the labels outside the held-out fifth."""
    labels = read(spark, folder, "labels").where(~held_out())
    scores = score(read(spark, folder, "documents").select("doc_id", "text"), labels)
    predicted = (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"), predicted, "toxic_evidence")


def keep_clean(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below the threshold, all columns kept."""
    return score(docs, labels).where(F.col("toxicity") < THRESHOLD).select(docs.columns)

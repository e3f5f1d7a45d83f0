"""Word n-gram counts over a table of text lines: exact, per group, and a bounded-memory estimate."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import ngrams, sentences
from quarry.operators.grouping import top_k, top_k_per_group
from quarry.session import ship_with_tasks


def tokenize(lines: DataFrame, keys: Sequence[str] = ("book_name", "line_no")) -> DataFrame:
    """One row per line with its ``sentences`` (lists of lower-cased words)."""
    return lines.select(*keys, sentences(F.col("line")).alias("sentences"))


def ngram_rows(lines: DataFrame, n: int = 3, keys: Sequence[str] = ()) -> DataFrame:
    """One row per n-gram occurrence: ``(*keys, ngram)``."""
    return lines.select(*keys, F.explode(ngrams(sentences(F.col("line")), n)).alias("ngram"))


def ngram_counts(lines: DataFrame, n: int = 3, keys: Sequence[str] = ()) -> DataFrame:
    """Exact occurrences of every n-gram (per ``keys`` when given): ``(*keys, ngram, n)``."""
    return ngram_rows(lines, n, keys).groupBy(*keys, "ngram").agg(F.count(F.lit(1)).alias("n"))


def top_ngrams(lines: DataFrame, n: int = 3, k: int = 10) -> DataFrame:
    """The ``k`` commonest n-grams, count descending then n-gram ascending: ``(ngram, estfrequency)``."""
    counts = ngram_counts(lines, n)
    return top_k(counts, [F.desc("n"), "ngram"], k).select("ngram", F.col("n").cast("double").alias("estfrequency"))


def top_ngrams_array(lines: DataFrame, n: int = 3, k: int = 10) -> DataFrame:
    """One row: the top ``k`` n-grams as an array of ``(ngram ARRAY<STRING>, estfrequency)``, best first."""
    top = top_ngrams(lines, n, k)
    ordered = F.array_sort(F.collect_list(F.struct((-F.col("estfrequency")).alias("neg"), F.col("ngram").alias("g"))))
    return top.agg(ordered.alias("_t")).select(
        F.transform(
            "_t",
            lambda e: F.struct(F.split(e["g"], " ").alias("ngram"), (-e["neg"]).alias("estfrequency")),
        ).alias("ngrams")
    )


def top_ngrams_per_group(lines: DataFrame, keys: Sequence[str], n: int = 3, k: int = 10) -> DataFrame:
    """The ``k`` commonest n-grams of each group: ``(*keys, pos, ngram, n)``."""
    counts = ngram_counts(lines, n, keys)
    top = top_k_per_group(counts, keys, [F.desc("n"), "ngram"], k)
    return top.select(*keys, F.col("pos").cast("int"), "ngram", "n")


# ---------------------------------------------------------------- bounded-memory estimate

DEFAULT_CAPACITY = 4096


def _frequent_items(batches: Iterator[pd.DataFrame], capacity: int) -> Iterator[pd.DataFrame]:
    """Misra-Gries summary of one partition, built batch by batch.

    Each Arrow batch is counted exactly and added to the summary; whenever
    the summary holds more than ``capacity`` keys, the (capacity+1)-th
    largest counter is subtracted from all and non-positive keys are dropped.
    Every kept counter then underestimates its key's count by at most
    (rows seen) / (capacity + 1), and memory stays within the summary plus one
    batch.
    """
    summary = pd.Series(dtype="int64")
    for batch in batches:
        summary = summary.add(batch["ngram"].value_counts(), fill_value=0)
        if len(summary) > capacity:
            cut = summary.nlargest(capacity + 1).iloc[-1]
            summary = summary[summary > cut] - cut
    yield pd.DataFrame({"ngram": summary.index.astype(str), "count": summary.astype("int64").values})


def approx_top_ngrams(lines: DataFrame, n: int = 3, k: int = 10, capacity: int = DEFAULT_CAPACITY) -> DataFrame:
    """Estimate the ``k`` commonest n-grams with memory bounded by ``capacity`` keys per task.

    Each task keeps a Misra-Gries summary of its n-grams; summaries are added
    key by key across tasks (summaries are mergeable: the sum of per-task
    underestimates is at most T / (capacity + 1) for T occurrences overall).
    Estimates never exceed the true count.
    """
    rows = ngram_rows(lines, n)
    summaries = rows.mapInPandas(lambda it: _frequent_items(it, capacity), "ngram string, count long")
    merged = summaries.groupBy("ngram").agg(F.sum("count").alias("est"))
    return top_k(merged, [F.desc("est"), "ngram"], k).select(
        "ngram", F.col("est").cast("double").alias("estfrequency")
    )


ship_with_tasks(__name__)

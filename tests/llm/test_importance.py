"""Importance resampling against a plain word-by-word count."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import importance

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, row string, weight string"


def buckets_of(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return [zlib.crc32(word.encode()) % importance.BUCKETS for word in WORD.findall(lower)]


def plain_ranks(docs, target, percent, least_words):
    s, t = (Counter(b for text in texts for b in buckets_of(text)) for texts in ([d[1] for d in docs], target))
    every, target_every = sum(s.values()) + importance.BUCKETS, sum(t.values()) + importance.BUCKETS
    rows = []
    for doc_id, text, *_ in docs:
        features = buckets_of(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * every / ((s[b] + 1) * target_every))) for b in features)
        draw = int(sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        rows.append((doc_id, len(features), weight, weight + math.floor(-1000 * math.log(-math.log((draw + 0.5) / 2**32)))))
    able = sorted((-r[3], r[0] is not None, r[0] or 0, r[1]) for r in rows if r[1] >= least_words)
    return rows, [(-a[0], a[3]) for a in able[: len(able) * percent // 100]]


def made_documents():
    draw = random.Random(1)
    words = ["The", "cat", "Überfall", "x9", "naïve", "中文", "it's", "a-b", "\x00nul", "ÀB"] + [f"w{n}" for n in range(200)]
    texts = [" ".join(draw.choices(words, k=draw.randint(0, 60))) for _ in range(300)]
    texts += [None, "", " \t", "same " * 70_000, *["copy of one text " * 9] * 5]
    rows = [(n, text, "r", "w") for n, text in enumerate(texts)]
    return rows + [(None, "no id " * 20, "r", None), (7, texts[7], None, "w"), (7, "cat " * 30, None, "w")]


def test_ranks_equal_a_plain_count(spark):
    docs, target = made_documents(), ["the cat sat on the cat", None, "中文 x9 " * 50]
    rows, best = plain_ranks(docs, target, 30, 20)
    frame = spark.createDataFrame(docs, SCHEMA).repartition(7)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    got = importance.ranked(frame, wanted, percent=30).collect()
    key = lambda row: tuple((value is None, value or 0) for value in row)
    assert sorted(((r.doc_id, r.n_features, r.weight, r.score) for r in got), key=key) == sorted(rows, key=key)
    drawn = sorted((r for r in got if r["rank"]), key=lambda r: r["rank"])
    assert [r["rank"] for r in drawn] == list(range(1, len(best) + 1))
    assert [(r.score, r.n_features) for r in drawn] == best
    kept = importance.resampled(frame, wanted, percent=30)
    assert kept.columns == frame.columns and kept.count() == len(best)


@pytest.mark.parametrize("most_words", [1, 2, 3])
def test_planes_give_exact_weights(most_words):
    draw = np.random.default_rng(most_words)
    gains = draw.integers(-15_000, 15_000, 1000)
    texts = [b"", b"one", b"again " * 5000, *(b" ".join(b"w%d" % n for n in draw.integers(0, 50, 80)) for _ in range(9))]
    features = [importance.feature_buckets(text, most_words, 1000) for text in texts]
    got = importance.weights_of(features, importance.gain_planes(gains), 1000)
    assert got.tolist() == [int(gains[f].sum()) for f in features]
    assert len(features[3]) == sum(80 - k for k in range(most_words))


def test_no_documents(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert importance.ranked(empty, empty).count() == 0
    some = spark.createDataFrame([(1, "a " * 30, "", "")], SCHEMA)
    assert importance.ranked(some, empty, percent=100).select("rank").first()[0] == 1
    assert importance.ranked(some.withColumn("text", F.lit(None).cast("string")), some).first().weight == 0

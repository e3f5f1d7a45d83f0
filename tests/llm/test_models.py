"""Toxicity scores and the language model on small made-up corpora."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import language_model, toxicity

PLAIN = [f"word{n}" for n in range(60)]


def test_toxic_texts_are_told_from_clean_ones(spark):
    draw = random.Random(1)
    rows = []
    for n in range(400):
        words = draw.choices(PLAIN, k=60)
        if n % 5 == 0:
            words[10:14] = draw.choices(["gruntling", "grunters", "Vexoid"], k=4)  # made up for the test
        rows.append((n, " ".join(words), "kept"))
    rows += [(400, None, "kept"), (401, "", "kept"), (401, "", "kept")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxicity string")
    labels = spark.createDataFrame([(n, int(n % 5 == 0)) for n in range(200)] + [(399, None), (999, 1)], "doc_id long, toxic int")
    scores = {r.doc_id: r for r in toxicity.score(docs, labels).collect()}
    assert all((scores[n].toxicity >= 0.5) == (n % 5 == 0) for n in range(400))
    assert all(e % 5 == 0 for e in scores[300].toxic_evidence) and scores[400].toxicity < 0.5
    kept = toxicity.keep_clean(docs, labels)
    assert kept.columns == docs.columns and kept.count() == 323
    assert toxicity.score(docs, labels.limit(0)).agg(F.max("toxicity")).first()[0] == 0


def test_telling_starts_do_not_depend_on_how_examples_are_spread(spark):
    # The words are made up for the test; "common" is in all toxic texts and in most clean ones.
    rows = [("gruntling common" if n % 5 == 0 else "plain common" if n % 5 < 4 else "plain", int(n % 5 == 0)) for n in range(100)]
    examples = spark.createDataFrame(rows, "text string, toxic int")
    found = [toxicity.telling_starts(examples.repartition(parts)) for parts in (1, 100)]
    assert found == [["gru"], ["gru"]]


def test_nearest_examples_equal_an_exhaustive_search():
    draw = random.Random(2)
    vectors = {tuple(sorted((t, draw.randint(1, 4)) for t in draw.sample(range(30), draw.randint(1, 6)))) for _ in range(500)}
    index = toxicity.Examples([(v, 1, n % 2, n) for n, v in enumerate(vectors)], 30)
    rows = sorted(vectors)
    for query in rows[:40]:
        own = dict(index.weights(query))
        cosines = [round(sum(own.get(t, 0) * w for t, w in index.weights(row)), 12) for row in rows]
        want = sorted(((-c, n) for n, c in enumerate(cosines) if c > 0))[: toxicity.NEIGHBOURS]
        assert [n for _, n in index.nearest(query)] == [n for _, n in want]


def test_rising_numbers_are_found():
    draw = np.random.default_rng(1)
    for size in (0, 1, 50, 5000):
        numbers = np.unique(draw.integers(0, 1 << 42, size))
        asked = np.concatenate([numbers, draw.integers(0, 1 << 42, 100), [-1, 0, (1 << 42) - 1]])
        places = {int(value): n for n, value in enumerate(numbers)}
        found = language_model.RisingNumbers(numbers, 42).opened().find(asked)
        assert found.tolist() == [places.get(int(value), -1) for value in asked]


def test_language_model_learns_context(spark):
    draw = random.Random(5)
    pairs = {f"a{n}": f"b{n}" for n in range(20)}
    texts = [" ".join(word for a in draw.choices(sorted(pairs), k=40) for word in (a, pairs[a])) for _ in range(300)]
    rows = [*enumerate([*texts, None, "", "A1 unseen"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in language_model.score_texts(docs, F.col("doc_id") < 200).collect()}
    tokens = [(text or "").lower().split() + ["\n"] for _, text in rows]
    counts = Counter(token for text in tokens[:200] for token in text)
    total = counts.total() + len(counts) + 1
    for n, text in enumerate(tokens):
        assert got[n].base_score == pytest.approx(sum(math.log10((counts[t] + 1) / total) for t in text))
        assert (got[n].n_tokens, got[n].n_known) == (len(text), sum(t in counts for t in text))
    assert all(got[n].score > 0.7 * got[n].base_score for n in range(200, 300))


def test_rows_that_repeat_are_scored_one_by_one(spark):
    rows = [(1, "a b"), (1, "a b"), (None, "a b"), (None, None), (2, ""), (2, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [(r.doc_id, r.n_tokens) for r in language_model.score_texts(docs, F.lit(True)).collect()]
    assert sorted(got, key=str) == sorted([(1, 3), (1, 3), (None, 3), (None, 1), (2, 1), (2, 1)], key=str)


def test_shares_after_a_context_sum_to_one():
    # Counts of five words alone, after a word seen 45 times, and after a pair seen 9 times.
    words, pairs, triples = np.array([40, 30, 20, 10, 5]), np.array([25, 10, 0, 4, 6]), np.array([9, 0, 0, 0, 0])
    inner, seen = np.ones(5, bool), 9 + language_model.SMOOTHING
    logs = language_model.log_shares(words / words.sum(), np.full(5, 45), pairs, np.full(5, 9), triples / seen, inner)
    assert (10**logs).sum() == pytest.approx(1)


def test_packed_numbers_come_back():
    for numbers in ([], [0], [5, 0, 300], [1 << 40, 7]):
        assert language_model.unpacked(language_model.packed(np.array(numbers, np.int64))).tolist() == numbers


def test_a_word_is_sought_among_the_successors_of_its_context():
    draw = np.random.default_rng(3)
    pairs = np.unique(draw.integers(0, 1 << language_model.NODE_BITS, 300))
    asked_pair, last = draw.integers(0, len(pairs), 4000), draw.integers(0, 40, 4000)
    pair_counts, counts = draw.integers(0, 50, len(pairs)), draw.integers(0, 3, 4000)
    counts[pair_counts[asked_pair] == 0] = 0
    trie = language_model.Trie((pairs, pair_counts), (pairs, pair_counts), (asked_pair, last, counts))
    totals = Counter()
    for key, count in zip(zip(asked_pair.tolist(), last.tolist()), counts.tolist()):
        totals[key] += count
    words, found_pairs, shares = trie.answers(pairs, asked_pair, last)
    assert words.tolist() == pair_counts.tolist()
    assert language_model.restored(found_pairs) == pytest.approx(pair_counts, rel=1e-3)
    for pair, word, code in zip(asked_pair.tolist(), last.tolist(), shares):
        want = totals[pair, word] / (pair_counts[pair] + language_model.SMOOTHING)
        assert (code == 0) == (want == 0) and (not code or 1 / language_model.restored(code) == pytest.approx(want, rel=1e-3))


@pytest.mark.parametrize("size", [700, 12_000_000])
def test_every_sequence_counts_however_rare(spark, monkeypatch, size):
    monkeypatch.setattr(language_model, "GROUP_BYTES", size)
    monkeypatch.setattr(language_model, "SHARD_BYTES", size)
    draw = random.Random(9)
    texts = [" ".join(draw.choices(PLAIN[:30], k=draw.randint(0, 200))) for _ in range(60)]
    docs = spark.createDataFrame([*enumerate(texts), (0, texts[0])], "doc_id long, text string")
    got = {r.doc_id: r.score for r in language_model.score_texts(docs, F.col("doc_id") < 40).collect()}
    tokens = [["\n", *text.split(), "\n"] for text in texts]
    seen = Counter(tuple(t[n : n + k]) for t in [*tokens[:40], tokens[0]] for k in (1, 2, 3) for n in range(k == 1, len(t) - k + 1))
    total = sum(n for key, n in seen.items() if len(key) == 1) + sum(len(key) == 1 for key in seen) + 1
    for n, text in enumerate(tokens):
        want = 0.0
        for at in range(1, len(text)):
            share = (seen[text[at],] + 1) / total
            for k in range(1, min(at, 2) + 1):
                share = (seen[tuple(text[at - k : at + 1])] + 20 * share) / (seen[tuple(text[at - k : at])] + 20)
            want += math.log10(share)
        assert got[n] == pytest.approx(want, rel=1e-3)

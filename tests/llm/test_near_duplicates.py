"""SimHash groups, embedding links, edit fingerprints and connected components against plain versions."""

from __future__ import annotations

import numpy as np
import pytest

from quarry.llm import edit_fingerprints, simhash, vectors
from quarry.operators.components import components

WORDS = [f"w{n}" for n in range(400)]


def made_texts(seed: int = 1) -> list[str | None]:
    """Invented texts: random ones, copies, light edits, and odd cases."""
    draw = np.random.default_rng(seed)
    texts = [" ".join(draw.choice(WORDS, draw.integers(5, 300))) for _ in range(30)]
    edited = [t.rsplit(" ", 1)[0] + " end" for t in texts[:15]]
    return [*texts, *edited, texts[0], texts[0].upper(), None, "", " \t\n", "one", "One", "x " * 30_000]


def smallest_reached(ids: list[int], linked) -> dict[int, int]:
    root = {i: i for i in ids}
    while True:
        before = dict(root)
        for a in ids:
            for b in ids:
                if linked(a, b):
                    root[a] = root[b] = min(root[a], root[b])
        if root == before:
            return root


def test_components_of_a_chain_a_star_and_loops(spark):
    links = [(n, n + 1) for n in range(40)] + [(100, n) for n in range(101, 130)] + [(7, 7), (200, 200), (5, 4)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{n: 0 for n in range(41)}, **{n: 100 for n in range(100, 130)}}


@pytest.mark.parametrize("distance", range(8))
def test_some_byte_group_survives_any_differing_bytes(distance):
    groups = simhash.posting_places(distance)
    from itertools import combinations

    for changed in combinations(range(8), distance):
        assert any(not set(changed) & set(group) for group in groups)


def test_simhash_groups_match_all_pairs(spark):
    texts = dict(enumerate(made_texts()))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    marks = {i: simhash.fingerprint(t or "") for i, t in texts.items()}
    want = smallest_reached(list(texts), lambda a, b: (marks[a] ^ marks[b]).bit_count() <= 4)
    got = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: r.component_id for r in got} == want
    assert {r.doc_id: r.simhash % 2**64 for r in got} == marks
    kept = simhash.keep_first_of_each_group(docs.selectExpr("*", "1 as component_id"))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))
    assert kept.columns == ["doc_id", "text", "component_id"]


def test_dense_groups_are_linked_without_all_pairs():
    draw = np.random.default_rng(3)
    values = np.unique(np.uint64(12345) ^ (np.uint64(1) << draw.integers(0, 64, 60).astype(np.uint64)))
    a, b = simhash.close_links(values, 4)
    assert len(a) == len(values) - 1 and set(a) | set(b) == set(values)


def test_vector_links_match_all_pairs(spark):
    draw = np.random.default_rng(2)
    base = draw.normal(size=(12, 20))
    close = base + draw.normal(size=base.shape) * 0.25
    rows = [[float(x) for x in row] for row in np.concatenate([base, close, base[:3], base[:1] * 7])]
    odd = [None, [], [0.0] * 20, [float("nan")] * 20, [None, *[1.0] * 19], [1.0, 2.0], [2.0, 4.0]]
    labels = [n % 2 for n in range(12)] * 2 + [0, 1, None, 0]
    table = [(n, v, k) for n, (v, k) in enumerate(zip([*rows, *odd], [*labels, *[0] * len(odd)]))]
    df = spark.createDataFrame(table, "vec_id long, embedding array<double>, label int")

    def linked(a: int, b: int) -> bool:
        (_, u, k), (_, v, m) = table[a], table[b]
        if a == b or k is None or k != m or not u or not v or len(u) != len(v) or None in u or None in v:
            return False
        u, v = np.array(u), np.array(v)
        return bool(np.isfinite(u @ v) and u.any() and v.any() and u @ v / np.sqrt((u @ u) * (v @ v)) >= 0.93)

    ids = list(range(len(table)))
    want = smallest_reached(ids, linked)
    for r in vectors.near_duplicate_vectors(df).collect():
        links = sum(linked(r.vec_id, other) for other in ids)
        assert (r.n_links, r.component_id, r.kept) == (links, want[r.vec_id], want[r.vec_id] == r.vec_id)


def test_hardly_any_close_pair_never_meets():
    draw = np.random.default_rng(4)
    a, b = draw.normal(size=(2, 2000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b /= np.linalg.norm(b, axis=1, keepdims=True)
    near = 0.93 * a + np.sqrt(1 - 0.93**2) * b
    met = (vectors.bucket_codes(a)[:, :, None] == vectors.bucket_codes(near)[:, None, :]).any(axis=(1, 2))
    assert met.mean() > 0.995


def test_edit_fingerprints_follow_edits(spark):
    texts = [t or "" for t in made_texts(5)][:30]
    changed = [t[: len(t) // 2] + "#" + t[len(t) // 2 + 3 :] for t in texts]
    own, edited = edit_fingerprints.walk(texts), edit_fingerprints.walk(changed)
    near = edit_fingerprints.likeness(own, edited)
    far = edit_fingerprints.likeness(own, np.roll(own, 1, axis=0))
    assert np.median(near) > 0.9 and far.max() < 0.4
    assert (edit_fingerprints.walk([texts[3], "", texts[3]]) == [own[3], [0] * 256, own[3]]).all()
    rows = [*enumerate([*texts, texts[2], None, ""])]
    marked = edit_fingerprints.fingerprints(spark.createDataFrame(rows, "doc_id long, text string"))
    groups = {r.doc_id: r.component_id for r in edit_fingerprints.similar_texts(marked).collect()}
    assert groups == {**{n: n for n in range(30)}, 30: 2, 31: 31, 32: 31}


def test_fingerprints_are_not_sent_with_every_band(spark, monkeypatch):
    sent, meeting_groups = [], edit_fingerprints.meeting_groups

    def noted(postings, *others):
        sent.append(dict(postings.dtypes))
        return meeting_groups(postings, *others)

    monkeypatch.setattr(edit_fingerprints, "meeting_groups", noted)
    marked = edit_fingerprints.fingerprints(spark.createDataFrame([(1, "one text"), (2, "one text!")], "doc_id long, text string"))
    edit_fingerprints.similar_texts(marked)
    assert sent == [{"number": "bigint", "band": "bigint"}]


def test_versions_of_documents_without_id_are_compared(spark):
    docs = spark.createDataFrame([(1, "one text"), (None, "another text"), (2, None)], "doc_id long, text string")
    versions = spark.createDataFrame([(1, None, "one text"), (None, 2, "another text"), (2, 1, "")], "doc_id long, next_id long, text string")
    got = {r.doc_id: (r.near_edited, r.next_id) for r in edit_fingerprints.compare_versions(docs, versions).collect()}
    assert got == {1: (1.0, None), None: (1.0, 2), 2: (1.0, 1)}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(docs).count() == 0
    none = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert vectors.near_duplicate_vectors(none).count() == 0

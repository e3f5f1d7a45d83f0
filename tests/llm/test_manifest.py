"""The dataset manifest against a plain recursive tree."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from quarry.llm.manifest import folded_root, leaf_digest, manifest, proof_digest

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string"


def hashed(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row):
    return hashed(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def climb(digests, fan_out):
    """The last digest, and for each first one the digests beside its way."""
    beside = [[] for _ in digests]
    groups = [[n] for n in range(len(digests))]
    while len(digests) > 1:
        runs = [range(at, min(at + fan_out, len(digests))) for at in range(0, len(digests), fan_out)]
        for run in runs:
            for node in run:
                for leaf in groups[node]:
                    beside[leaf] += [digests[other] for other in run if other != node]
        groups = [[leaf for node in run for leaf in groups[node]] for run in runs]
        digests = [hashed(*(digests[node] for node in run)) for run in runs]
    return digests[0], beside


def plain_manifest(rows, fan_out):
    by_source = {}
    for row in rows:
        by_source.setdefault(row[1], []).append(row)
    names = sorted(by_source, key=lambda name: (name is not None, (name or "").encode()))
    trees = []
    for name in names:
        ordered = sorted(by_source[name], key=lambda row: (row[0] is not None, row[0] or 0, plain_leaf(row)))
        trees.append((ordered, *climb([plain_leaf(row) for row in ordered], fan_out)))
    root, above = climb([subroot for _, subroot, _ in trees], fan_out)
    return sorted(
        (plain_leaf(row), subroot, root, hashed(*beside, *top))
        for (ordered, subroot, besides), top in zip(trees, above)
        for row, beside in zip(ordered, besides)
    )


def made_rows():
    sizes = {None: 3, "": 1, "b": 17, "a": 16, "é": 300, "=": 33, "zz": 2}
    rows = [(n * 7 % 301 + 1000 * at, name, None if n % 5 == 0 else "en", n, f"Text {n} é" if n % 4 else None)
            for at, (name, size) in enumerate(sizes.items()) for n in range(size)]
    return rows + [(None, "b", None, None, None), (None, None, None, None, ""), rows[30], (5, "b", "", 0, ""), (5, "b", None, 0, "")]


@pytest.mark.parametrize("fan_out", [2, 16])
def test_digests_equal_a_plain_tree(spark, fan_out):
    rows = made_rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    proven = manifest(docs.select("doc_id", "source", leaf_digest().alias("leaf")), fan_out)
    got = proven.select("leaf", "subroot", "root", proof_digest(), folded_root("leaf")).collect()
    assert sorted(tuple(row)[:4] for row in got) == plain_manifest(rows, fan_out)
    assert all(row[4] == row.root for row in got)


def test_a_changed_field_leads_to_another_root(spark):
    docs = spark.createDataFrame(made_rows(), SCHEMA)
    found = leaf_digest(text=F.coalesce("text", F.lit(""))).alias("found")
    leaves = docs.select("doc_id", "source", "text", leaf_digest().alias("leaf"), found)
    for row in manifest(leaves).withColumn("folded", folded_root("found")).collect():
        assert (row.folded == row.root) == (row.text is not None)


def test_few_documents(spark):
    docs = spark.createDataFrame([(1, "s", "en", 1, "x")], SCHEMA)
    leaves = docs.select("doc_id", "source", leaf_digest().alias("leaf"))
    only = manifest(leaves).withColumn("proof", proof_digest()).first()
    assert only.leaf == only.subroot == only.root and only.proof == hashed()
    assert manifest(leaves.limit(0)).count() == 0

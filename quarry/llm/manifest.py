"""A manifest that proves which documents a dataset holds.

Every document is a leaf, known by the digest of its fields. Sixteen neighbours at a
time are hashed into a parent, level by level, until one digest is left for each
source, and the sources' digests are hashed the same way into one root. With the
digests beside its way up, a document can be checked against the root without any
other document.

Each level is one window over runs of sixteen nodes: columns at fixed offsets before
and after a node hold its siblings, and the first node of a run hashes the parent.
No window holds more than one run, so a source of any size spreads over all tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.grouping import number_rows
from quarry.session import stored

#: Nodes that are hashed into one parent.
FAN_OUT = 16
#: The fields that a document's digest covers, in order.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts: Column) -> Column:
    """SHA-256 of texts put together, in lower-case hexadecimal digits."""
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(fields: tuple[str, ...] = FIELDS, **changed: Column) -> Column:
    """The digest of a row's fields, each with its length in bytes; a null field differs from an empty one.

    A field named in ``changed`` takes that value instead of its column's.
    """

    def framed(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return digest(*(framed(changed.get(name, F.col(name))) for name in fields))


def _height(nodes: int, fan_out: int) -> int:
    """Levels above ``nodes`` nodes until one is left."""
    height = 0
    while nodes > 1:
        nodes, height = -(-nodes // fan_out), height + 1
    return height


def _with_siblings(nodes: DataFrame, fan_out: int) -> DataFrame:
    """Add ``run``, ``slot`` and the digests ``before`` and ``after`` each node in its run, put together."""
    run = Window.partitionBy("tree", "run").orderBy("slot")
    length = F.least(F.lit(fan_out), F.col("nodes") - F.col("run") * fan_out)
    offsets = range(1, fan_out)
    before = [F.when(F.col("slot") >= k, F.lag("digest", k).over(run)).otherwise("") for k in reversed(offsets)]
    after = [F.when(F.col("slot") + k < F.col("length"), F.lead("digest", k).over(run)).otherwise("") for k in offsets]
    return (
        nodes.withColumn("run", F.floor(F.col("place") / fan_out))
        .withColumn("slot", F.col("place") % fan_out)
        .withColumn("length", length)
        .withColumns({"before": F.concat(*before), "after": F.concat(*after)})
    )


def _proven(nodes: DataFrame, height: int, fan_out: int, finish: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Add to every node what ``finish`` tells of its tree's last node, and the steps up to there.

    Nodes have ``tree``, ``place`` from 0, ``nodes`` (of the tree on this level) and
    ``digest``. ``finish`` takes the last nodes and returns ``tree``, ``path`` and more.
    A tree that is down to one node goes up unchanged while others still shrink.
    """
    if not height:
        return nodes.join(finish(nodes.select("tree", "digest")), "tree")
    level = _with_siblings(nodes, fan_out)
    alone = F.col("nodes") == 1
    parents = level.where("slot = 0").select(
        "tree",
        F.col("run").alias("place"),
        F.ceil(F.col("nodes") / fan_out).alias("nodes"),
        F.when(alone, F.col("digest")).otherwise(digest(F.col("digest"), F.col("after"))).alias("digest"),
    )
    above = _proven(stored(parents, "manifest-level"), height - 1, fan_out, finish)
    above = above.drop("nodes", "digest").withColumnsRenamed({"place": "run", "path": "rest"})
    step = F.array(F.struct("before", "after"))
    path = F.when(alone, F.col("rest")).otherwise(F.concat(step, F.col("rest")))
    return level.join(above, ["tree", "run"]).withColumn("path", path).drop("run", "slot", "length", "before", "after", "rest")


def manifest(leaves: DataFrame, fan_out: int = FAN_OUT) -> DataFrame:
    """Add to every leaf its source's digest ``subroot``, the ``root`` and its ``path`` up to it.

    Takes ``source``, ``doc_id``, ``leaf`` and further columns, whose names must not be
    those that this adds or ``tree``, ``place``, ``nodes`` and ``digest``. Leaves of a source stand in the order of
    ``doc_id``, sources in that of their names, nulls first in both; rows that share an
    id go by their digest. The path is the list of steps, each with the digests
    ``before`` and ``after`` the node on the way. An empty table gives an empty one.
    """
    # "" sorts before "=", so the source without a name comes first
    keyed = leaves.withColumn("tree", F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")))
    # stored first, for ordering reads its input twice
    placed = number_rows(stored(keyed, "manifest-leaves"), ["tree", "doc_id", "leaf"], "place")
    sizes = placed.groupBy("tree").agg(F.min("place").alias("first"), F.count("*").alias("nodes"))
    sources = stored(number_rows(sizes, ["tree"], "source_place"), "manifest-sources")
    count, most = sources.agg(F.count("*"), F.coalesce(F.max("nodes"), F.lit(0))).first()

    def source_proofs(subroots: DataFrame) -> DataFrame:
        """The steps from each source's digest to the root."""
        last = subroots.withColumnsRenamed({"tree": "name", "digest": "subroot"})
        nodes = last.join(sources.withColumnRenamed("tree", "name"), "name").select(
            F.lit("sources").alias("tree"),
            (F.col("source_place") - 1).alias("place"),
            F.lit(count).alias("nodes"),
            F.col("subroot").alias("digest"),
            "name",
            "subroot",
        )
        proven = _proven(stored(nodes, "manifest-subroots"), _height(count, fan_out), fan_out, root_proof)
        return proven.select(F.col("name").alias("tree"), "subroot", "root", "path")

    def root_proof(last: DataFrame) -> DataFrame:
        """No steps are left at the root."""
        return last.select("tree", F.col("digest").alias("root"), F.array().cast("array<struct<before:string,after:string>>").alias("path"))

    nodes = placed.join(sources.select("tree", "first", "nodes"), "tree").withColumns(
        {"place": F.col("place") - F.col("first"), "digest": F.col("leaf")}
    )
    proven = _proven(nodes.drop("first"), _height(most, fan_out), fan_out, source_proofs)
    return proven.drop("tree", "place", "nodes", "digest")


def proof_digest(path: str = "path") -> Column:
    """One digest of all siblings on a path, from the leaf up and from left to right."""
    steps = F.transform(F.col(path), lambda step: F.concat(step["before"], step["after"]))
    return F.sha2(F.array_join(steps, ""), 256)


def folded_root(leaf: str, path: str = "path") -> Column:
    """The root that a leaf's digest leads to along a path; it is the true one only for the true leaf."""
    return F.aggregate(F.col(path), F.col(leaf), lambda node, step: digest(step["before"], node, step["after"]))

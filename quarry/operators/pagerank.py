"""Weighted PageRank over a directed edge table, with durable, resumable rounds.

The weighting follows Xing and Ghorbani, "Weighted PageRank Algorithm"
(CNSR 2004), in the variant these jobs use. With ``m(v,u)`` the number of edge
rows from ``v`` to ``u`` and ``I``/``O`` the in- and out-degrees counting
repeated edges, and ``T(v)`` the distinct targets of ``v`` that cite something::

    SI(v)  = sum over p in T(v) of m(v,p) * I(p)
    SO(v)  = sum over p in T(v) of m(v,p) * O(p)
    w(v,u) = I(u) * O(u) / (m(v,u)^2 * SI(v) * SO(v))          u in T(v)

    r0(v)   = 1/N                      N = number of distinct endpoints
    rk+1(u) = d * sum of w(v,u) * rk(v) + (1-d)/N  over v with a row in rk

A vertex that receives nothing in a round has no row in that round and sends
nothing in the next; ranks are not normalised.

The weights are loop-invariant: they are computed once, hash-partitioned by
source and checkpointed with that partitioning, so each round shuffles only the rank table and the
map-side combined contributions. The links of a hub page are split into parts that
spread over the partitions, and its rank is sent to each of them. Every finished round is written to the state
folder; a later call with the same folder resumes after the last one.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.graph import degrees, vertex_count
from quarry.session import list_dir, materialize, path_exists, write_marker

DAMPING = 0.85
ROUNDS = 10
#: A source with more links than this is split into parts, which lie in different partitions.
LINKS_PER_PART = 1 << 20


def edge_weights(edges: DataFrame, degree_rows: DataFrame | None = None) -> DataFrame:
    """``(src, dst, weight)`` for every source and each distinct target that has outgoing edges.

    ``degree_rows`` may pass in the ``(id, in_degree, out_degree)`` table of
    ``edges`` when it is already computed.
    """
    m = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).cast("double").alias("m"))
    deg = (degrees(edges) if degree_rows is None else degree_rows).where(F.col("out_degree") > 0).select(
        F.col("id").alias("dst"),
        F.col("in_degree").cast("double").alias("i_deg"),
        F.col("out_degree").cast("double").alias("o_deg"),
    )
    targets = m.join(deg, "dst")
    sums = targets.groupBy("src").agg(
        F.sum(F.col("m") * F.col("i_deg")).alias("si"), F.sum(F.col("m") * F.col("o_deg")).alias("so")
    )
    weight = (F.col("i_deg") * F.col("o_deg")) / (F.col("m") * F.col("m") * F.col("si") * F.col("so"))
    return targets.join(sums, "src").select("src", "dst", weight.alias("weight"))


def first_round(weights: DataFrame, n: int, damping: float = DAMPING) -> DataFrame:
    """r1 from r0 = 1/N: every source holds the initial rank, so no join with a rank table is needed."""
    base = (1.0 - damping) / n
    return weights.groupBy(F.col("dst").alias("id")).agg(
        (F.lit(damping / n) * F.sum("weight") + F.lit(base)).alias("score")
    )


def next_round(weights: DataFrame, ranks: DataFrame, n: int, damping: float = DAMPING, hubs: DataFrame | None = None) -> DataFrame:
    """One update: send each ranked source's score along its weighted edges and sum per target.

    ``weights`` is as from :func:`by_source`, and ``hubs`` as from :func:`hub_parts` if any source is split.
    """
    base = (1.0 - damping) / n
    scores, keys = ranks.select(F.col("id").alias("src"), "score"), ["src"]
    if hubs is not None:
        parts = F.sequence(F.lit(0), F.coalesce(F.col("parts"), F.lit(1)) - 1)
        scores = scores.join(F.broadcast(hubs), "src", "left").select("src", "score", F.explode(parts).alias("part"))
        keys = ["src", "part"]
    sent = weights.join(scores, keys)
    return sent.groupBy(F.col("dst").alias("id")).agg(
        (F.lit(damping) * F.sum(F.col("weight") * F.col("score")) + F.lit(base)).alias("score")
    )


def _finished_rounds(spark: SparkSession, state_dir: str) -> dict[int, str]:
    """Folder of a committed write for each finished round (Spark writes ``_SUCCESS`` last)."""
    done: dict[int, str] = {}
    for name in sorted(list_dir(spark, state_dir)):
        if name.startswith("round=") and path_exists(spark, f"{state_dir}/{name}/_SUCCESS"):
            done.setdefault(int(name.split("=", 1)[1].split("-", 1)[0]), f"{state_dir}/{name}")
    return done


def _input_mark(edges: DataFrame, damping: float) -> str:
    """A marker name that tells runs over other edges or with another damping apart."""
    rows, mixed, total = edges.agg(
        F.count(F.lit(1)), F.bit_xor(F.xxhash64("src", "dst")), F.sum(F.hash("src", "dst").cast("long"))
    ).first()
    return f"input={rows}_{mixed}_{total}_{damping}"


def _stored_vertex_count(spark: SparkSession, state_dir: str, mark: str) -> int | None:
    """N of the run that the folder holds; an error if that run had another input."""
    names = list_dir(spark, state_dir)
    if not names:
        return None
    if mark not in names:
        raise ValueError(f"{state_dir} holds the state of a run with other edges or another damping")
    return next((int(name.split("=", 1)[1]) for name in names if name.startswith("n_vertices=")), None)


def hub_parts(weights: DataFrame, links_per_part: int = LINKS_PER_PART) -> DataFrame:
    """``(src, parts)`` of the sources that are split.

    There is at most one for every ``links_per_part`` links, so the table can be sent to every task.
    """
    parts = F.ceil(F.count(F.lit(1)) / links_per_part).cast("int")
    return materialize(weights.groupBy("src").agg(parts.alias("parts")).where("parts > 1"))


def by_source(weights: DataFrame, partitions: int, hubs: DataFrame | None = None) -> DataFrame:
    """The weights checkpointed by source, so that joins on ``src`` need not shuffle them again.

    If there are hubs, the weights get a column ``part`` and lie by source and part.

    Adaptive execution forgets how a stored table is partitioned; it is off for this one write.
    """
    conf, setting = weights.sparkSession.conf, "spark.sql.adaptive.enabled"
    before = conf.get(setting)
    keys = ["src"]
    if hubs is not None:
        part = F.coalesce(F.pmod(F.xxhash64("dst"), F.col("parts")).cast("int"), F.lit(0))
        weights = weights.join(F.broadcast(hubs), "src", "left").select("src", "dst", "weight", part.alias("part"))
        keys = ["src", "part"]
    conf.set(setting, "false")
    try:
        return materialize(weights.repartition(partitions, *keys))
    finally:
        conf.set(setting, before)


def weighted_pagerank(
    edges: DataFrame,
    state_dir: str,
    rounds: int = ROUNDS,
    damping: float = DAMPING,
    partitions: int | None = None,
    degree_rows: DataFrame | None = None,
) -> tuple[DataFrame, int]:
    """Run ``rounds`` rounds and return ``(ranks, N)``; ``ranks`` has columns ``(id, score)``.

    Round ``k`` is stored as Parquet in a new folder ``state_dir/round=k-<id>``. When the
    folder already holds finished rounds (after a stop), the run resumes from
    the last of them instead of starting again; a folder with the state of
    another input is refused. ``degree_rows`` may pass in
    the materialised ``(id, in_degree, out_degree)`` table of ``edges``; its
    row count is N.
    """
    done, n = _finished_run(edges, state_dir, rounds, damping, partitions, degree_rows)
    return edges.sparkSession.read.schema(_rank_schema(edges)).parquet(done[rounds]), n


def ranks_by_round(edges: DataFrame, state_dir: str, rounds: int = ROUNDS, damping: float = DAMPING) -> DataFrame:
    """``(round, id, score)`` after each round of :func:`weighted_pagerank`, resumed in the same way."""
    done, _ = _finished_run(edges, state_dir, rounds, damping)
    reader = edges.sparkSession.read.schema(_rank_schema(edges))
    return reduce(
        DataFrame.unionByName,
        (reader.parquet(done[k]).select(F.lit(k).alias("round"), "id", "score") for k in range(1, rounds + 1)),
    )


def _rank_schema(edges: DataFrame) -> str:
    return f"id {edges.schema['src'].dataType.simpleString()}, score double"


def _finished_run(
    edges: DataFrame,
    state_dir: str,
    rounds: int,
    damping: float,
    partitions: int | None = None,
    degree_rows: DataFrame | None = None,
) -> tuple[dict[int, str], int]:
    """The folder of every round up to ``rounds``, after running those that are missing, and N."""
    spark = edges.sparkSession
    edges = edges.select("src", "dst")
    mark = _input_mark(edges, damping)
    n = _stored_vertex_count(spark, state_dir, mark)
    if n is None:
        write_marker(spark, f"{state_dir}/{mark}")
        n = vertex_count(edges) if degree_rows is None else degree_rows.count()
        write_marker(spark, f"{state_dir}/n_vertices={n}")
    done = _finished_rounds(spark, state_dir)
    start = max([k for k in done if k <= rounds], default=0)
    schema = _rank_schema(edges)
    if start < rounds:
        weights = materialize(edge_weights(edges, degree_rows))
        parts = partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")), weights.count() // LINKS_PER_PART + 1)
        hubs = hub_parts(weights)
        hubs = None if hubs.isEmpty() else hubs
        weights = by_source(weights, parts, hubs)
        for k in range(start + 1, rounds + 1):
            if k == 1:
                ranks = first_round(weights, n, damping)
            else:
                ranks = next_round(weights, spark.read.schema(schema).parquet(done[k - 1]), n, damping, hubs)
            # Each attempt writes a new folder, so a half-written earlier attempt is left untouched.
            done[k] = f"{state_dir}/round={k}-{uuid.uuid4().hex[:8]}"
            ranks.write.parquet(done[k])
    return done, n


def fill_missing_ranks(ranks: DataFrame, in_deg: DataFrame, n: int, damping: float = DAMPING) -> DataFrame:
    """Every vertex with incoming edges, with its final score or ``(1-d)/N`` when it has none.

    ``in_deg`` has columns ``(id, in_degree)``; the result ``(id, in_degree, score)``.
    """
    return in_deg.join(ranks, "id", "left").select(
        "id", "in_degree", F.coalesce(F.col("score"), F.lit((1.0 - damping) / n)).alias("score")
    )

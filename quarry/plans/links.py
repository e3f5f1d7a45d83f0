"""Web-link graph: distinct links, vertices, degrees and their distributions, mutual links, weighted PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import graph
from quarry.operators.components import components
from quarry.operators.pagerank import fill_missing_ranks, weighted_pagerank
from quarry.session import materialize, work_dir
from quarry.sources.sinks import write_row_text, write_table
from quarry.sources.tables import read_table


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "link_pairs").select("src", "dst")


def distinct_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each directed link once."""
    return graph.distinct_edges(_edges(spark, data_dir))


def graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every endpoint id with the vertex count N on every row."""
    ids = materialize(graph.vertices(_edges(spark, data_dir)))
    return ids.select("id", F.lit(ids.count()).cast("long").alias("n_vertices"))


def in_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct incoming links per page."""
    return graph.in_degrees(distinct_edges(spark, data_dir))


def out_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct outgoing links per page."""
    return graph.out_degrees(distinct_edges(spark, data_dir))


def in_degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of all vertices at each in-degree over distinct links."""
    deg, n = graph.degree_table(distinct_edges(spark, data_dir))
    return graph.degree_distribution(deg, "in_degree", n)


def out_degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of all vertices at each out-degree over distinct links."""
    deg, n = graph.degree_table(distinct_edges(spark, data_dir))
    return graph.degree_distribution(deg, "out_degree", n)


def reciprocal_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links whose reverse link also exists."""
    return graph.reciprocal_edges(_edges(spark, data_dir))


def mutual_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each mutually linked pair once, smaller id first."""
    return graph.mutual_pairs(_edges(spark, data_dir))


def sink_row_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write mutual pairs (``a b`` and ``[a,b]``) and the in-degree distribution (``(d,fraction)``)."""
    base = work_dir(spark, "row-text")
    pairs = materialize(mutual_pairs(spark, data_dir))
    dist = in_degree_distribution(spark, data_dir)
    outputs = [
        ("space", write_row_text(pairs, ["a", "b"], "space", f"{base}/space")),
        ("tuple", write_row_text(dist, ["in_degree", "fraction"], "tuple", f"{base}/tuple")),
        ("row", write_row_text(pairs, ["a", "b"], "row", f"{base}/row")),
    ]
    result = None
    for style, lines in outputs:
        styled = lines.select(F.lit(style).alias("style"), "value")
        result = styled if result is None else result.unionByName(styled)
    return result


def mutual_links_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Link list to every mutually linked pair, written one ``a b`` line per pair to a new folder."""
    pairs = materialize(mutual_pairs(spark, data_dir))
    write_row_text(pairs, ["a", "b"], "space", out_dir or work_dir(spark, "mutual-links"))
    return pairs


def mutual_groups_of(edges: DataFrame) -> DataFrame:
    """``(id, group_id, pages)`` for each page with a mutual link, groups named by their smallest page."""
    pairs = materialize(graph.mutual_pairs(edges))
    pages = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    groups = pages.join(components(pairs).withColumnRenamed("node", "id"), "id", "left").select(
        "id", F.coalesce("component", "id").alias("group_id")
    )
    groups = materialize(groups)
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("pages"))
    return groups.join(sizes, "group_id").select("id", "group_id", "pages")


def mutual_link_groups_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Link list to groups of pages that hang together through mutual links, written to a new folder."""
    return write_table(mutual_groups_of(_edges(spark, data_dir)), out_dir or work_dir(spark, "mutual-link-groups"))


def link_in_degree_distribution_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Link list to the share of pages at each in-degree, written as ``(d,fraction)`` lines to a new folder."""
    dist = materialize(in_degree_distribution(spark, data_dir))
    write_row_text(dist, ["in_degree", "fraction"], "tuple", out_dir or work_dir(spark, "in-degree-distribution"))
    return dist


def link_weighted_pagerank(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Ten rounds of weighted PageRank on the link graph (repeats kept); every page with incoming links.

    A state folder lets a stopped run go on.
    """
    edges = _edges(spark, data_dir)
    deg, n = graph.degree_table(edges)
    ranks, _ = weighted_pagerank(edges, state_dir or work_dir(spark, "link-pagerank"), degree_rows=deg)
    return fill_missing_ranks(ranks, deg.where(F.col("in_degree") > 0).select("id", "in_degree"), n)


# ---------------------------------------------------------------- reference SQL

DISTINCT_EDGES_SQL = "SELECT DISTINCT src, dst FROM link_pairs"

_VERTICES_SQL = "SELECT src AS id FROM link_pairs UNION SELECT dst FROM link_pairs"

GRAPH_VERTICES_SQL = f"SELECT id, (SELECT count(*) FROM ({_VERTICES_SQL}))::BIGINT AS n_vertices FROM ({_VERTICES_SQL})"

IN_DEGREES_SQL = f"SELECT dst AS id, count(*)::BIGINT AS in_degree FROM ({DISTINCT_EDGES_SQL}) GROUP BY dst"

OUT_DEGREES_SQL = f"SELECT src AS id, count(*)::BIGINT AS out_degree FROM ({DISTINCT_EDGES_SQL}) GROUP BY src"

IN_DEGREE_DISTRIBUTION_SQL = f"""
SELECT in_degree, count(*) / (SELECT count(*) FROM ({_VERTICES_SQL}))::DOUBLE AS fraction
FROM ({IN_DEGREES_SQL}) GROUP BY in_degree
"""

OUT_DEGREE_DISTRIBUTION_SQL = f"""
SELECT out_degree, count(*) / (SELECT count(*) FROM ({_VERTICES_SQL}))::DOUBLE AS fraction
FROM ({OUT_DEGREES_SQL}) GROUP BY out_degree
"""

RECIPROCAL_EDGES_SQL = """
SELECT DISTINCT e.src, e.dst FROM link_pairs e
WHERE EXISTS (SELECT 1 FROM link_pairs r WHERE r.src = e.dst AND r.dst = e.src)
"""

MUTUAL_PAIRS_SQL = f"SELECT src AS a, dst AS b FROM ({RECIPROCAL_EDGES_SQL}) WHERE src <= dst"

MUTUAL_LINK_GROUPS_SQL = f"""
WITH RECURSIVE both_ways AS (SELECT a, b FROM ({MUTUAL_PAIRS_SQL}) UNION SELECT b, a FROM ({MUTUAL_PAIRS_SQL})),
reached AS (SELECT a AS id, a AS other FROM both_ways
            UNION SELECT r.id, l.b FROM reached r JOIN both_ways l ON l.a = r.other),
least AS (SELECT id, min(other) AS group_id FROM reached GROUP BY id)
SELECT id, group_id, count(*) OVER (PARTITION BY group_id)::BIGINT AS pages FROM least
"""


def unrolled_pagerank_sql(edges_sql: str, rounds: int = 10, damping: float = 0.85, fill: bool = True) -> str:
    """Weighted PageRank written out round by round in plain SQL, followed by the default fill.

    ``edges_sql`` yields ``(src, dst)`` rows with repeats. With ``fill`` the
    result has columns ``(id, in_degree, score)``, one row per vertex with
    incoming edges; without it, the rows ``(id, score)`` of the last round.
    """
    ctes = [
        f"e AS ({edges_sql})",
        "nv AS (SELECT count(*)::DOUBLE AS n FROM (SELECT src AS id FROM e UNION SELECT dst FROM e))",
        "ind AS (SELECT dst AS id, count(*) AS i FROM e GROUP BY dst)",
        "outd AS (SELECT src AS id, count(*) AS o FROM e GROUP BY src)",
        "m AS (SELECT src, dst, count(*)::DOUBLE AS m FROM e GROUP BY src, dst)",
        "t AS (SELECT m.src, m.dst, m.m, ind.i::DOUBLE AS i, outd.o::DOUBLE AS o "
        "FROM m JOIN ind ON ind.id = m.dst JOIN outd ON outd.id = m.dst)",
        "s AS (SELECT src, sum(m * i) AS si, sum(m * o) AS so FROM t GROUP BY src)",
        "w AS (SELECT t.src, t.dst, t.i * t.o / (t.m * t.m * s.si * s.so) AS w FROM t JOIN s USING (src))",
        "r0 AS (SELECT id, 1.0 / (SELECT n FROM nv) AS score FROM (SELECT src AS id FROM e UNION SELECT dst FROM e))",
    ]
    for k in range(1, rounds + 1):
        ctes.append(
            f"r{k} AS (SELECT w.dst AS id, {damping} * sum(w.w * r.score) + (1 - {damping}) / (SELECT n FROM nv) AS score "
            f"FROM w JOIN r{k - 1} r ON r.id = w.src GROUP BY w.dst)"
        )
    if not fill:
        return "WITH " + ",\n".join(ctes) + f"\nSELECT id, score FROM r{rounds}"
    return (
        "WITH " + ",\n".join(ctes) + f"\nSELECT ind.id, ind.i::BIGINT AS in_degree, "
        f"coalesce(r{rounds}.score, (1 - {damping}) / (SELECT n FROM nv)) AS score "
        f"FROM ind LEFT JOIN r{rounds} ON r{rounds}.id = ind.id"
    )


LINK_WEIGHTED_PAGERANK_SQL = unrolled_pagerank_sql("SELECT src, dst FROM link_pairs")

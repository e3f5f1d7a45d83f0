"""Link graph: distinct links, degrees, distributions, mutual pairs and weighted PageRank."""

from __future__ import annotations

import pytest

from conftest import assert_same, duck, rows_of
from quarry.operators import graph
from quarry.plans import links as plan

SMALL = [(1, 2), (1, 2), (2, 1), (3, 2), (3, 3), (4, 1)]


def edges_df(spark, rows):
    return spark.createDataFrame(rows, "src long, dst long")


def test_small_graph(spark):
    e = edges_df(spark, SMALL)
    assert graph.vertex_count(e) == 4
    assert rows_of(graph.mutual_pairs(e)) == [(1, 2), (3, 3)]
    assert rows_of(graph.reciprocal_edges(e)) == [(1, 2), (2, 1), (3, 3)]
    dist = graph.degree_distribution(graph.in_degrees(graph.distinct_edges(e)), "in_degree", 4)
    assert rows_of(dist) == [(1, 0.25), (2, 0.5)]
    with_repeats = graph.degree_distribution(graph.in_degrees(e), "in_degree", 4)
    assert rows_of(with_repeats) == [(1, 0.25), (2, 0.25), (3, 0.25)]


def test_degrees_sum_to_edges_and_reversal_keeps_mutual_pairs(spark, sf_dir):
    e = plan._edges(spark, sf_dir)
    d = graph.distinct_edges(e)
    n_distinct = d.count()
    assert graph.in_degrees(d).agg({"in_degree": "sum"}).first()[0] == n_distinct
    assert graph.out_degrees(d).agg({"out_degree": "sum"}).first()[0] == n_distinct
    reversed_e = e.selectExpr("dst AS src", "src AS dst")
    assert rows_of(graph.mutual_pairs(e)) == rows_of(graph.mutual_pairs(reversed_e))


@pytest.mark.parametrize(
    "query,sql",
    [
        (plan.distinct_edges, plan.DISTINCT_EDGES_SQL),
        (plan.graph_vertices, plan.GRAPH_VERTICES_SQL),
        (plan.in_degrees, plan.IN_DEGREES_SQL),
        (plan.out_degrees, plan.OUT_DEGREES_SQL),
        (plan.in_degree_distribution, plan.IN_DEGREE_DISTRIBUTION_SQL),
        (plan.out_degree_distribution, plan.OUT_DEGREE_DISTRIBUTION_SQL),
        (plan.reciprocal_edges, plan.RECIPROCAL_EDGES_SQL),
        (plan.mutual_pairs, plan.MUTUAL_PAIRS_SQL),
        (plan.mutual_links_job, plan.MUTUAL_PAIRS_SQL),
        (plan.link_in_degree_distribution_job, plan.IN_DEGREE_DISTRIBUTION_SQL),
        (plan.link_weighted_pagerank, plan.LINK_WEIGHTED_PAGERANK_SQL),
    ],
)
def test_against_sql(spark, sf_dir, query, sql):
    assert_same(query(spark, sf_dir), duck(sf_dir), sql)


def test_row_text_styles(spark, sf_dir):
    rows = plan.sink_row_text(spark, sf_dir).collect()
    styles = {s: [r.value for r in rows if r.style == s] for s in ("space", "tuple", "row")}
    pairs = rows_of(plan.mutual_pairs(spark, sf_dir))
    assert sorted(styles["space"]) == sorted(f"{a} {b}" for a, b in pairs)
    assert sorted(styles["row"]) == sorted(f"[{a},{b}]" for a, b in pairs)
    assert all(v.startswith("(") and v.endswith(")") for v in styles["tuple"])

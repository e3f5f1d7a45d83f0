"""Statistics of a directed graph given as an edge table ``(src, dst)``.

Vertices are the edge endpoints; there are no isolated vertices. Every
operator is an aggregation with a map-side partial step, so hub vertices with
millions of edges are combined before the shuffle rather than in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import materialize


def distinct_edges(edges: DataFrame) -> DataFrame:
    """Each directed ``(src, dst)`` once; self-loops kept."""
    return edges.select("src", "dst").distinct()


def vertices(edges: DataFrame, name: str = "id") -> DataFrame:
    """Every id appearing as an endpoint, once."""
    return edges.select(F.explode(F.array("src", "dst")).alias(name)).distinct()


def vertex_count(edges: DataFrame) -> int:
    """N, the number of distinct endpoints (a scalar computed on the cluster)."""
    return vertices(edges).count()


def in_degrees(edges: DataFrame, id_col: str = "id", name: str = "in_degree") -> DataFrame:
    """Incoming edge rows per vertex; vertices with none have no row."""
    return edges.groupBy(F.col("dst").alias(id_col)).agg(F.count(F.lit(1)).alias(name))


def out_degrees(edges: DataFrame, id_col: str = "id", name: str = "out_degree") -> DataFrame:
    """Outgoing edge rows per vertex; vertices with none have no row."""
    return edges.groupBy(F.col("src").alias(id_col)).agg(F.count(F.lit(1)).alias(name))


def degrees(edges: DataFrame, id_col: str = "id") -> DataFrame:
    """``(id, in_degree, out_degree)`` for every vertex, from one aggregation over both endpoints."""
    ends = edges.select(
        F.explode(
            F.array(
                F.struct(F.col("dst").alias("v"), F.lit(1).alias("i"), F.lit(0).alias("o")),
                F.struct(F.col("src").alias("v"), F.lit(0).alias("i"), F.lit(1).alias("o")),
            )
        ).alias("e")
    )
    return ends.groupBy(F.col("e.v").alias(id_col)).agg(
        F.sum("e.i").cast("long").alias("in_degree"), F.sum("e.o").cast("long").alias("out_degree")
    )


def degree_table(edges: DataFrame, id_col: str = "id") -> tuple[DataFrame, int]:
    """Materialised ``(id, in_degree, out_degree)`` of every vertex, and N.

    Every vertex is an endpoint, so it has a row here; N is the row count.
    One aggregation over the endpoints replaces separate passes for the
    vertex set, the in-degrees and the out-degrees.
    """
    table = materialize(degrees(edges, id_col))
    return table, table.count()


def degree_distribution(degree_rows: DataFrame, degree_col: str, n_vertices: int) -> DataFrame:
    """Share of all ``n_vertices`` at each degree value of ``degree_rows`` above zero.

    Vertices with degree zero are in N but in no row, so the fractions may
    sum to less than one. ``n_vertices`` is a scalar, so no join with a total
    is needed.
    """
    return degree_rows.where(F.col(degree_col) > 0).groupBy(degree_col).agg(
        (F.count(F.lit(1)) / F.lit(float(n_vertices))).alias("fraction")
    )


def _pair_directions(edges: DataFrame) -> DataFrame:
    """Per unordered pair ``(a <= b)``: bit 1 when ``a -> b`` occurs, bit 2 when ``b -> a`` does.

    A self-loop sets both bits. One aggregation with a map-side partial step
    replaces a self-join of the edge table.
    """
    a = F.least("src", "dst")
    b = F.greatest("src", "dst")
    bit = F.when(F.col("src") == F.col("dst"), F.lit(3)).when(F.col("src") < F.col("dst"), F.lit(1)).otherwise(F.lit(2))
    return edges.select(a.alias("a"), b.alias("b"), bit.alias("bit")).groupBy("a", "b").agg(
        F.bit_or("bit").alias("dirs")
    )


def mutual_pairs(edges: DataFrame) -> DataFrame:
    """Each pair of vertices linked both ways once, smaller id first; a self-loop is its own reverse."""
    return _pair_directions(edges).where(F.col("dirs") == 3).select("a", "b")


def reciprocal_edges(edges: DataFrame) -> DataFrame:
    """Distinct edges whose reverse also occurs; both directions of a pair, a self-loop once."""
    pairs = mutual_pairs(edges)
    both = F.when(
        F.col("a") == F.col("b"), F.array(F.struct(F.col("a").alias("src"), F.col("b").alias("dst")))
    ).otherwise(
        F.array(
            F.struct(F.col("a").alias("src"), F.col("b").alias("dst")),
            F.struct(F.col("b").alias("src"), F.col("a").alias("dst")),
        )
    )
    return pairs.select(F.explode(both).alias("e")).select("e.src", "e.dst")

"""Watch lists, the movie catalogue and explicit ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.sources.text_lines import whole_number


def scan_user_items(lines: DataFrame) -> DataFrame:
    """Watch-list lines ``user_id<TAB>movie#movie#...`` -> one ``(user_id, item_id)`` per listed movie.

    The line is split at its first tab. Tokens are read as whole numbers with
    surrounding white space ignored; empty and non-numeric tokens are skipped,
    as are lines without a tab or with a non-numeric user. Repeats are kept.
    """
    tab = F.instr(F.col("line"), "\t")
    user = whole_number(F.substring(F.col("line"), F.lit(1), tab - 1))
    rest = F.substring(F.col("line"), tab + 1, F.lit(1 << 30))
    items = (
        lines.where(tab > 0)
        .select(user.alias("user_id"), F.explode(F.split(rest, "#", -1)).alias("token"))
        .where(F.col("user_id").isNotNull())
    )
    return items.select("user_id", whole_number(F.col("token")).alias("item_id")).where(
        F.col("item_id").isNotNull()
    )


def scan_item_titles(lines: DataFrame) -> DataFrame:
    """Catalogue lines ``movie_id#title[#...]`` -> ``(line_no, item_id, title)``.

    The title is the second ``#`` field exactly as written; later fields are
    ignored. Lines with fewer than two fields or a non-numeric id give no row.
    """
    f = F.split(F.col("line"), "#", -1)
    return (
        lines.where(F.size(f) >= 2)
        .select("line_no", whole_number(F.get(f, 0)).alias("item_id"), F.get(f, 1).alias("title"))
        .where(F.col("item_id").isNotNull())
    )


def scan_preferences(ratings: DataFrame) -> DataFrame:
    """Explicit ratings -> one ``(user_id, item_id, rating)`` per pair.

    Rows with a null rating are skipped. When a pair repeats, the entry with
    the greatest ``rated_at`` wins (a null ``rated_at`` counts as earliest), and
    among rows still tied the highest rating. One aggregation, combined map-side.
    """
    latest = F.max(
        F.struct(
            F.col("rated_at").isNotNull().alias("dated"),
            F.coalesce(F.col("rated_at"), F.lit(0)).alias("at"),
            F.col("rating").alias("rating"),
        )
    )
    return (
        ratings.where(F.col("rating").isNotNull())
        .groupBy("user_id", "item_id")
        .agg(latest.alias("best"))
        .select("user_id", "item_id", F.col("best.rating").alias("rating"))
    )

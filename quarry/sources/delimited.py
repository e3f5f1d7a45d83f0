"""Delimited numeric text lines: link pairs, play counts, alias pairs and ratings.

Each parser takes a DataFrame with a ``line`` column (as from
:func:`quarry.sources.text_lines.scan_text_lines`) and returns typed rows.
Lines whose fields are missing or not numbers are dropped; with
``strict=True`` any such line raises instead.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.sources.text_lines import strip_ws


@dataclass(frozen=True)
class Layout:
    """The fields of a kind of line: names and types in order, and which may be missing."""

    separator: str
    fields: tuple[tuple[str, str], ...]
    optional: tuple[str, ...] = ()
    placeholder: str = "false"

    @property
    def names(self) -> list[str]:
        return [name for name, _ in self.fields]


LAYOUTS = {
    "links": Layout(r"\s+", (("src", "bigint"), ("dst", "bigint"))),
    "plays": Layout(r"\s+", (("user_id", "bigint"), ("artist_id", "bigint"), ("plays", "double"))),
    "aliases": Layout("\t", (("alias_id", "bigint"), ("canonical_id", "bigint")), placeholder="alias_id = 0 and canonical_id = 0"),
    "ratings": Layout(
        "[,\t]",
        (("user_id", "bigint"), ("item_id", "bigint"), ("rating", "double"), ("rated_at", "bigint")),
        optional=("rated_at",),
    ),
}


#: A decimal number. A cast alone would also take type suffixes, as in ``3d``.
DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _field(parts: Column, i: int, kind: str) -> Column:
    text = strip_ws(F.get(parts, i))
    return F.when(text.rlike(DECIMAL), text.try_cast(kind))


def typed_fields(lines: DataFrame, layout: Layout) -> DataFrame:
    """Each ``line`` with its typed fields and ``ok``, whether all that it must have are numbers."""
    text = F.col("line") if "\t" in layout.separator else strip_ws(F.col("line"))
    parts = F.split(text, layout.separator)
    rows = lines.select("line", *(_field(parts, i, kind).alias(name) for i, (name, kind) in enumerate(layout.fields)))
    needed = [F.col(name).isNotNull() for name in layout.names if name not in layout.optional]
    ok = ~F.expr(layout.placeholder)
    for present in needed:
        ok = present & ok
    return rows.withColumn("ok", F.coalesce(ok, F.lit(False)))


def _parsed(lines: DataFrame, layout: Layout, strict: bool) -> DataFrame:
    rows = typed_fields(lines, layout)
    if strict:
        bad = rows.where(~F.col("ok")).limit(1).collect()
        if bad:
            raise ValueError(f"malformed line: {bad[0]['line']!r}")
    return rows.where("ok").select(*layout.names)


def parse_edge_lines(lines: DataFrame, sep: str = r"\s+", strict: bool = False) -> DataFrame:
    """``src dst`` lines -> ``(src BIGINT, dst BIGINT)``."""
    return _parsed(lines, replace(LAYOUTS["links"], separator=sep), strict)


def parse_play_lines(lines: DataFrame, sep: str = r"\s+", strict: bool = False) -> DataFrame:
    """``user artist plays`` lines -> ``(user_id, artist_id, plays DOUBLE)``."""
    return _parsed(lines, replace(LAYOUTS["plays"], separator=sep), strict)


def parse_alias_lines(lines: DataFrame) -> DataFrame:
    """``alias<TAB>canonical`` lines -> ``(alias_id, canonical_id)``; one-field lines give a NULL target."""
    return typed_fields(lines, LAYOUTS["aliases"]).where("alias_id is not null").select("alias_id", "canonical_id")


def usable_alias_lines(lines: DataFrame) -> DataFrame:
    """Alias lines with two numbers, without the placeholder pair of zeros; repeats are kept."""
    return _parsed(lines, LAYOUTS["aliases"], strict=False)


def parse_rating_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """``user,item,rating[,timestamp]`` lines (comma or tab) -> ``(user_id, item_id, rating, rated_at)``.

    Lines starting with ``#`` are comments.
    """
    return _parsed(lines.where(~F.col("line").startswith("#")), LAYOUTS["ratings"], strict)

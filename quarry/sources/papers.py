"""Tagged citation records: lines grouped into records, then papers and citation edges.

A record starts at each line beginning with ``#*`` (the title) and runs to the
next such line or the end of the file. Inside a record, ``#index`` gives the
paper id, each ``#%`` line a cited id and ``#!`` the abstract; only ``#%``
lines after ``#index`` and before the first ``#!`` are citations.

Grouping lines into records needs, for every line, the last ``#*`` line at or
before it. That is a running maximum in file order. To keep every task bounded
whatever the file size, lines are cut into buckets of consecutive line numbers:
the running maximum is taken inside each bucket, and lines that precede their
bucket's first title take the last title of the earlier buckets, found from a
small table with one row per bucket.

Papers and edges are then found from per-record aggregates (the title line,
the first ``#index`` line, the first ``#!`` line) and a join of the ``#%``
lines with those bounds; only :func:`scan_records`, whose output is the
record text itself, gathers a record's lines into one value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TITLE_TAG = "#*"
INDEX_TAG = "#index"
REF_TAG = "#%"
ABSTRACT_TAG = "#!"
AUTHORS_TAG = "#@"
YEAR_TAG = "#t"
VENUE_TAG = "#c"

LINES_PER_BUCKET = 1 << 16


def _record_starts(lines: DataFrame, lines_per_bucket: int = LINES_PER_BUCKET) -> DataFrame:
    """Each line with ``start_line``, the line number of its record's title line (NULL before the first)."""
    marked = lines.select(
        "file_name",
        "line_no",
        "line",
        F.floor(F.col("line_no") / lines_per_bucket).alias("bucket"),
        F.when(F.col("line").startswith(TITLE_TAG), F.col("line_no")).alias("title_line"),
    )
    upto_here = Window.partitionBy("file_name", "bucket").orderBy("line_no").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = marked.withColumn("local_start", F.max("title_line").over(upto_here))
    per_bucket = marked.groupBy("file_name", "bucket").agg(F.max("title_line").alias("last_title"))
    earlier = Window.partitionBy("file_name").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(
        "file_name", "bucket", F.max("last_title").over(earlier).alias("carried_start")
    )
    return local.join(carry, ["file_name", "bucket"]).select(
        "file_name",
        "line_no",
        "line",
        F.coalesce("local_start", "carried_start").alias("start_line"),
    )


def record_lines(lines: DataFrame) -> DataFrame:
    """Records as arrays of their lines: ``(file_name, start_line, lines ARRAY<STRING>)``.

    Exact copies of a file line (same ``file_name`` and ``line_no``) count once.
    """
    starts = _record_starts(lines).where(F.col("start_line").isNotNull())
    grouped = starts.groupBy("file_name", "start_line").agg(
        F.array_sort(F.array_distinct(F.collect_list(F.struct("line_no", "line")))).alias("entries")
    )
    return grouped.select("file_name", "start_line", F.transform("entries", lambda e: e["line"]).alias("lines"))


def _record_text(lines: Column) -> Column:
    first = F.substring(F.get(lines, 0), len(TITLE_TAG) + 1, 1 << 30)
    body = F.concat(F.array(first), F.slice(lines, 2, F.size(lines)))
    n = F.size(body)
    trimmed = F.when((n > 1) & (F.get(body, n - 1) == F.lit("")), F.slice(body, 1, n - 1)).otherwise(body)
    return F.array_join(trimmed, "\n")


def scan_records(lines: DataFrame) -> DataFrame:
    """``(file_name, line_no, line)`` -> ``(file_name, start_line, text)``, one row per non-empty record."""
    return (
        record_lines(lines)
        .select("file_name", "start_line", _record_text(F.col("lines")).alias("text"))
        .where(F.col("text") != "")
    )


def _paper_lines(lines: DataFrame) -> DataFrame:
    """The tagged lines that papers are read from, with ``start_line``; abstracts are cut down to their tag."""
    line = F.col("line")
    tagged = line.rlike("^#([*!%@]|index)")
    short = F.when(line.startswith(ABSTRACT_TAG), F.lit(ABSTRACT_TAG)).otherwise(line)
    kept = lines.where(tagged).select("file_name", "line_no", short.alias("line"))
    return _record_starts(kept).where(F.col("start_line").isNotNull())


def _record_bounds(starts: DataFrame) -> DataFrame:
    """Per record with an ``#index`` line: its paper id, title, id line and first abstract line.

    Computed with plain aggregates over the record's lines, so no group
    gathers a whole record. Exact copies of a line count once.
    """
    is_index = F.col("line").startswith(INDEX_TAG)
    first_index = F.min(F.when(is_index, F.struct("line_no", F.substring("line", len(INDEX_TAG) + 1, 1 << 30).alias("id"))))
    bounds = starts.groupBy("file_name", "start_line").agg(
        first_index.alias("_idx"),
        F.min(F.when(F.col("line").startswith(ABSTRACT_TAG), F.col("line_no"))).alias("abstract_no"),
        F.max(F.when(F.col("line_no") == F.col("start_line"), F.substring("line", len(TITLE_TAG) + 1, 1 << 30))).alias("title"),
    )
    return bounds.where(F.col("_idx").isNotNull()).select(
        "file_name", "start_line", F.col("_idx.id").alias("paper_id"), "title",
        F.col("_idx.line_no").alias("index_no"), "abstract_no",
    )


def _reference_lines(starts: DataFrame, bounds: DataFrame) -> DataFrame:
    """``(file_name, start_line, line_no, paper_id, dst)`` for every citation line of a record."""
    refs = starts.where(F.col("line").startswith(REF_TAG) & (F.length("line") > len(REF_TAG))).select(
        "file_name", "start_line", "line_no", F.substring("line", len(REF_TAG) + 1, 1 << 30).alias("dst")
    ).distinct()
    b = bounds.select("file_name", "start_line", "paper_id", "index_no", "abstract_no")
    return refs.join(b, ["file_name", "start_line"]).where(
        (F.col("line_no") > F.col("index_no"))
        & (F.col("abstract_no").isNull() | (F.col("line_no") < F.col("abstract_no")))
    ).select("file_name", "start_line", "line_no", "paper_id", "dst")


def scan_papers(lines: DataFrame) -> DataFrame:
    """Records with an ``#index`` line -> ``(paper_id, title, refs)``; ``refs`` keeps line order and repeats.

    ``refs`` is gathered per paper from its citation lines only.
    """
    starts = _paper_lines(lines)
    bounds = _record_bounds(starts)
    refs = _reference_lines(starts, bounds).groupBy("file_name", "start_line").agg(
        F.array_sort(F.collect_list(F.struct("line_no", "dst"))).alias("_refs")
    )
    return bounds.join(refs, ["file_name", "start_line"], "left").select(
        "paper_id",
        "title",
        F.coalesce(F.transform("_refs", lambda e: e["dst"]), F.array().cast("array<string>")).alias("refs"),
    )


def extract_paper_titles(papers: DataFrame) -> DataFrame:
    """``(paper_id, title)``, one row per record with an id."""
    return papers.select("paper_id", "title")


def extract_citations(papers: DataFrame) -> DataFrame:
    """Directed citation edges ``(src, dst)``, citing paper to cited id, repeats kept."""
    return papers.select(F.col("paper_id").alias("src"), F.explode("refs").alias("dst"))


def citation_edges(lines: DataFrame) -> DataFrame:
    """Citation edges straight from the lines, without building the paper table's arrays."""
    starts = _paper_lines(lines)
    return _reference_lines(starts, _record_bounds(starts)).select(F.col("paper_id").alias("src"), "dst")


def paper_titles(lines: DataFrame) -> DataFrame:
    """``(paper_id, title)`` per record with an id, straight from the lines."""
    return _record_bounds(_paper_lines(lines)).select("paper_id", "title")


def paper_authors(lines: DataFrame) -> DataFrame:
    """Distinct ``(author, paper_id)``: the comma-separated names on a record's author lines."""
    starts = _paper_lines(lines)
    names = starts.where(F.col("line").startswith(AUTHORS_TAG)).select(
        "file_name", "start_line", F.explode(F.split(F.substring("line", len(AUTHORS_TAG) + 1, 1 << 30), ",")).alias("name")
    )
    papers = _record_bounds(starts).select("file_name", "start_line", "paper_id")
    return (
        names.select("file_name", "start_line", F.trim("name").alias("author"))
        .where("author != ''")
        .join(papers, ["file_name", "start_line"])
        .select("author", "paper_id")
        .distinct()
    )


def paper_venues(lines: DataFrame) -> DataFrame:
    """``(paper_id, year, venue)`` of every paper, null where unknown; of records with one id the first counts.

    Year and venue stand on a record's first line of their kind. A year has four digits.
    """
    kept = _record_starts(lines.where(F.col("line").rlike("^#([*tc]|index)"))).where("start_line is not null")

    def first(tag: str) -> Column:
        rest = F.trim(F.substring("line", len(tag) + 1, 1 << 30))
        return F.min(F.when(F.col("line").startswith(tag), F.struct("line_no", rest.alias("rest"))))["rest"]

    year, venue = F.col("year"), F.col("venue")
    details = kept.groupBy("file_name", "start_line").agg(first(YEAR_TAG).alias("year"), first(VENUE_TAG).alias("venue"))
    known = F.struct(
        "file_name", "start_line", F.when(year.rlike(r"^[0-9]{4}\z"), year.try_cast("int")).alias("year"), F.nullif(venue, F.lit("")).alias("venue")
    )
    papers = _record_bounds(_paper_lines(lines)).select("file_name", "start_line", "paper_id")
    return papers.join(details, ["file_name", "start_line"]).groupBy("paper_id").agg(F.min(known).alias("known")).select("paper_id", "known.year", "known.venue")

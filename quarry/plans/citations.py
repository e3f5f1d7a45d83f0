"""Citations: tagged records to papers and edges, weighted PageRank, and the ten top papers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import hashing
from quarry.operators import graph
from quarry.operators import pagerank as pr
from quarry.operators.grouping import top_k
from quarry.plans.links import unrolled_pagerank_sql
from quarry.session import materialize, work_dir
from quarry.sources import papers as src
from quarry.sources.sinks import row_lines, write_lines_once, write_table
from quarry.sources.tables import read_table

TOP_K = 10


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "paper_lines")


def _papers(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.scan_papers(_lines(spark, data_dir))


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.citation_edges(_lines(spark, data_dir))


def scan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tagged lines grouped into records: (file_name, start_line, text)."""
    return src.scan_records(_lines(spark, data_dir))


def scan_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed paper table (paper_id, title, refs) and return it."""
    path = work_dir(spark, "papers")
    _papers(spark, data_dir).write.parquet(path)
    return spark.read.parquet(path)


def extract_paper_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """(paper_id, title) per record with an id."""
    return src.paper_titles(_lines(spark, data_dir))


def extract_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Citation edges (src, dst), repeats kept."""
    return _edges(spark, data_dir)


def vertex_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """A stable 64-bit vertex id for every paper id occurring in an edge."""
    edges = _edges(spark, data_dir)
    return hashing.vertex_dictionary(edges.select(F.explode(F.array("src", "dst")).alias("paper_id")))


def citation_in_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Citations received per paper, repeats counted."""
    return graph.in_degrees(_edges(spark, data_dir), "paper_id")


def citation_out_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Citations made per paper, repeats counted."""
    return graph.out_degrees(_edges(spark, data_dir), "paper_id")


def edge_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weight of every citation edge in the weighted PageRank."""
    return pr.edge_weights(_edges(spark, data_dir))


def pagerank_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first round of weighted PageRank from r0 = 1/N."""
    edges = _edges(spark, data_dir)
    n = graph.vertex_count(edges)
    return pr.first_round(pr.edge_weights(edges), n).select(F.col("id").alias("paper_id"), "score")


def _ranked(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> tuple[DataFrame, DataFrame, int]:
    """Edges, final ranks and N; ``edges`` is returned as the in-degree table ``(id, in_degree)``."""
    edges = materialize(_edges(spark, data_dir))
    deg, n = graph.degree_table(edges)
    ranks, _ = pr.weighted_pagerank(edges, state_dir or work_dir(spark, "citation-pagerank"), degree_rows=deg)
    return _cited(deg), ranks, n


def _cited(deg: DataFrame) -> DataFrame:
    return deg.where(F.col("in_degree") > 0).select("id", "in_degree")


def weighted_pagerank(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Ten rounds of weighted PageRank over the citations; a state folder lets a stopped run go on."""
    _, ranks, _ = _ranked(spark, data_dir, state_dir)
    return ranks.select(F.col("id").alias("paper_id"), "score")


def citation_vertex_ranks_by_round(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """The ranks after each of the ten rounds; a state folder lets a stopped run go on."""
    edges = materialize(_edges(spark, data_dir))
    rounds = pr.ranks_by_round(edges, state_dir or work_dir(spark, "citation-pagerank"))
    return rounds.select("round", F.col("id").alias("paper_id"), "score")


def author_impact_of(lines: DataFrame) -> DataFrame:
    """``(author, papers, citations, h_index)`` for every author of a record with an id.

    A paper's citations are the distinct papers that cite it. Papers are counted
    per author and number of citations first, so the order within an author is
    taken over these counts only.
    """
    cited = src.citation_edges(lines).distinct().groupBy(F.col("dst").alias("paper_id")).agg(F.count(F.lit(1)).alias("cited"))
    papers = src.paper_authors(lines).join(cited, "paper_id", "left")
    counts = papers.groupBy("author", F.coalesce("cited", F.lit(0)).alias("cited")).agg(F.count(F.lit(1)).alias("n"))
    as_often = F.sum("n").over(Window.partitionBy("author").orderBy(F.desc("cited")))
    return counts.withColumn("h", F.least("cited", as_often)).groupBy("author").agg(
        F.sum("n").alias("papers"), F.sum(F.col("n") * F.col("cited")).alias("citations"), F.max("h").alias("h_index")
    )


def author_h_index_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Citation records to every author's papers, citations and h-index, written to a new folder."""
    return write_table(author_impact_of(_lines(spark, data_dir)), out_dir or work_dir(spark, "author-impact"))


def venue_impact_of(lines: DataFrame) -> DataFrame:
    """``(venue, year, papers, citations, impact)``: how often a venue's papers of the two years before are cited in a year.

    A year counts if any paper is from it, and a citing paper counts once for each paper that it cites.
    """
    papers = materialize(src.paper_venues(lines).where("year is not null"))
    years = papers.select("year").distinct()
    of_year = papers.where("venue is not null").groupBy("venue", "year").agg(F.count(F.lit(1)).alias("papers"))
    later = F.explode(F.array(F.col("year") + 1, F.col("year") + 2)).alias("year")
    recent = of_year.select("venue", "papers", later).groupBy("venue", "year").agg(F.sum("papers").alias("papers"))
    citing = papers.select(F.col("paper_id").alias("src"), "year")
    cited = papers.where("venue is not null").select(F.col("paper_id").alias("dst"), "venue", F.col("year").alias("published"))
    found = src.citation_edges(lines).distinct().join(citing, "src").join(cited, "dst").where("year - published in (1, 2)")
    citations = found.groupBy("venue", "year").agg(F.count(F.lit(1)).alias("citations"))
    rows = recent.join(years, "year", "left_semi").join(citations, ["venue", "year"], "left").fillna(0, ["citations"])
    return rows.select("venue", "year", "papers", "citations", (F.col("citations") / F.col("papers")).alias("impact"))


def venue_impact_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Citation records to every venue's two-year impact factor, year by year, written to a new folder."""
    return write_table(venue_impact_of(_lines(spark, data_dir)), out_dir or work_dir(spark, "venue-impact"))


def _filled(in_deg: DataFrame, ranks: DataFrame, n: int) -> DataFrame:
    return pr.fill_missing_ranks(ranks, in_deg, n).withColumnRenamed("id", "paper_id")


def fill_missing_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cited paper with its final score, or the teleport share when it has none."""
    edges, ranks, n = _ranked(spark, data_dir)
    return _filled(edges, ranks, n)


def label_of(filled: DataFrame, titles: DataFrame) -> DataFrame:
    """Attach titles: one row per (ranked paper, title row); ids without a record vanish."""
    return filled.join(titles, "paper_id").select("paper_id", "title", "in_degree", "score")


def label_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final scores with titles."""
    edges, ranks, n = _ranked(spark, data_dir)
    return label_of(_filled(edges, ranks, n), extract_paper_titles(spark, data_dir))


def top_of(labelled: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` best papers: score (rounded to 12 places) descending, then in-degree, title, id."""
    order = [F.desc(F.round("score", 12)), F.desc("in_degree"), F.desc("title"), "paper_id"]
    return top_k(labelled, order, k, pos="pos").select(F.col("pos").cast("int"), "title", "in_degree", "score")


def top_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest-ranked titled papers."""
    return top_of(label_ranks(spark, data_dir))


def citation_degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of all citation vertices at each in-degree."""
    deg, n = graph.degree_table(_edges(spark, data_dir))
    return graph.degree_distribution(deg, "in_degree", n)


@dataclass
class CitationRankOutput:
    """What :func:`citation_rank_job_of` produced."""

    top: DataFrame
    top_path: str
    distribution_path: str
    edges_path: str


def citation_rank_job_of(lines: DataFrame, out_dir: str, state_dir: str) -> CitationRankOutput:
    """Tagged citation lines -> top papers, degree distribution and edge list, written as tuples.

    The paper table is parsed once and checkpointed. PageRank rounds are kept
    in ``state_dir``; calling again with the same folders after a stop resumes
    from the last finished round and writes only the outputs that are missing.
    """
    papers = materialize(src.scan_papers(lines))
    edges = src.extract_citations(papers)
    deg, n = graph.degree_table(edges)
    ranks, _ = pr.weighted_pagerank(edges, state_dir, degree_rows=deg)
    top = materialize(top_of(label_of(_filled(_cited(deg), ranks, n), src.extract_paper_titles(papers))))
    out = CitationRankOutput(
        top.select("title", "in_degree", "score"), f"{out_dir}/top", f"{out_dir}/distribution", f"{out_dir}/edges"
    )
    outputs = {
        "top": (row_lines(top.orderBy("pos"), ["title", "in_degree", "score"], "tuple"), out.top_path),
        "distribution": (row_lines(graph.degree_distribution(deg, "in_degree", n), ["in_degree", "fraction"], "tuple"), out.distribution_path),
        "edges": (row_lines(edges, ["src", "dst"], "tuple"), out.edges_path),
    }
    for name, (rows, path) in outputs.items():
        write_lines_once(rows, path, state_dir, name)
    return out


def citation_rank_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, state_dir: str | None = None) -> DataFrame:
    """Citation records to the ten top papers, plus the degree distribution and edge list outputs.

    Given the same two folders after a stop, it goes on where it was.
    """
    base = work_dir(spark, "citation-rank")
    return citation_rank_job_of(_lines(spark, data_dir), out_dir or f"{base}/out", state_dir or f"{base}/state").top


# ---------------------------------------------------------------- reference SQL

_RECORD_LINES_SQL = """
SELECT * FROM (
  SELECT file_name, line_no, line,
         max(CASE WHEN starts_with(line, '#*') THEN line_no END)
           OVER (PARTITION BY file_name ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS start_line
  FROM (SELECT DISTINCT file_name, line_no, line FROM paper_lines))
WHERE start_line IS NOT NULL
"""

SCAN_RECORDS_SQL = f"""
WITH r AS (SELECT file_name, start_line, list(line ORDER BY line_no) AS lines
           FROM ({_RECORD_LINES_SQL}) GROUP BY file_name, start_line),
b AS (SELECT file_name, start_line, list_prepend(substr(lines[1], 3), lines[2:]) AS body FROM r)
SELECT file_name, start_line, text FROM (
  SELECT file_name, start_line,
         array_to_string(CASE WHEN len(body) > 1 AND body[len(body)] = '' THEN body[1:len(body) - 1] ELSE body END,
                         chr(10)) AS text
  FROM b)
WHERE text <> ''
"""

_PAPERS_SQL = f"""
WITH rl AS ({_RECORD_LINES_SQL}),
b AS (SELECT file_name, start_line,
             min(line_no) FILTER (WHERE starts_with(line, '#index')) AS idx_no,
             min(line_no) FILTER (WHERE starts_with(line, '#!')) AS abs_no
      FROM rl GROUP BY file_name, start_line),
p AS (SELECT b.file_name, b.start_line, b.idx_no, b.abs_no,
             substr(i.line, 7) AS paper_id, substr(t.line, 3) AS title
      FROM b JOIN rl i ON i.file_name = b.file_name AND i.line_no = b.idx_no
             JOIN rl t ON t.file_name = b.file_name AND t.line_no = b.start_line),
refs AS (SELECT p.file_name, p.start_line, list(substr(x.line, 3) ORDER BY x.line_no) AS refs
         FROM p JOIN rl x ON x.file_name = p.file_name AND x.start_line = p.start_line
         WHERE x.line_no > p.idx_no AND (p.abs_no IS NULL OR x.line_no < p.abs_no)
           AND starts_with(x.line, '#%') AND length(x.line) > 2
         GROUP BY p.file_name, p.start_line)
SELECT p.paper_id, p.title, coalesce(refs.refs, []::VARCHAR[]) AS refs
FROM p LEFT JOIN refs USING (file_name, start_line)
"""

SCAN_PAPERS_SQL = _PAPERS_SQL

EXTRACT_PAPER_TITLES_SQL = f"SELECT paper_id, title FROM ({_PAPERS_SQL})"

EXTRACT_CITATIONS_SQL = f"SELECT paper_id AS src, unnest(refs) AS dst FROM ({_PAPERS_SQL})"

CITATION_IN_DEGREES_SQL = f"SELECT dst AS paper_id, count(*)::BIGINT AS in_degree FROM ({EXTRACT_CITATIONS_SQL}) GROUP BY dst"

CITATION_OUT_DEGREES_SQL = f"SELECT src AS paper_id, count(*)::BIGINT AS out_degree FROM ({EXTRACT_CITATIONS_SQL}) GROUP BY src"

CITATION_DEGREE_DISTRIBUTION_SQL = f"""
SELECT in_degree, count(*) / (SELECT count(*) FROM (SELECT src FROM ({EXTRACT_CITATIONS_SQL})
                                                   UNION SELECT dst FROM ({EXTRACT_CITATIONS_SQL})))::DOUBLE AS fraction
FROM ({CITATION_IN_DEGREES_SQL}) GROUP BY in_degree
"""

EDGE_WEIGHTS_SQL = (
    unrolled_pagerank_sql(EXTRACT_CITATIONS_SQL, rounds=0, fill=False).rsplit("SELECT id, score FROM r0", 1)[0]
    + "SELECT src, dst, w AS weight FROM w"
)

PAGERANK_STEP_SQL = "SELECT id AS paper_id, score FROM (" + unrolled_pagerank_sql(EXTRACT_CITATIONS_SQL, rounds=1, fill=False) + ")"

WEIGHTED_PAGERANK_SQL = "SELECT id AS paper_id, score FROM (" + unrolled_pagerank_sql(EXTRACT_CITATIONS_SQL, fill=False) + ")"

RANKS_BY_ROUND_SQL = unrolled_pagerank_sql(EXTRACT_CITATIONS_SQL, fill=False).rsplit("SELECT id, score FROM r10", 1)[0] + (
    " UNION ALL ".join(f"SELECT {k}::INTEGER AS round, id AS paper_id, score FROM r{k}" for k in range(1, 11))
)

AUTHOR_H_INDEX_SQL = f"""
WITH rl AS ({_RECORD_LINES_SQL}),
ids AS (SELECT file_name, start_line, arg_min(substr(line, 7), line_no) AS paper_id
        FROM rl WHERE starts_with(line, '#index') GROUP BY ALL),
names AS (SELECT file_name, start_line, trim(unnest(string_split(substr(line, 3), ','))) AS author
          FROM rl WHERE starts_with(line, '#@')),
papers AS (SELECT DISTINCT author, paper_id FROM names JOIN ids USING (file_name, start_line) WHERE author <> ''),
cited AS (SELECT dst AS paper_id, count(DISTINCT src) AS cited FROM ({EXTRACT_CITATIONS_SQL}) GROUP BY dst),
ranked AS (SELECT author, coalesce(cited, 0) AS cited,
                  row_number() OVER (PARTITION BY author ORDER BY coalesce(cited, 0) DESC) AS place
           FROM papers LEFT JOIN cited USING (paper_id))
SELECT author, count(*)::BIGINT AS papers, sum(cited)::BIGINT AS citations,
       (count(*) FILTER (WHERE cited >= place))::BIGINT AS h_index
FROM ranked GROUP BY author
"""

VENUE_IMPACT_SQL = f"""
WITH rl AS ({_RECORD_LINES_SQL}),
records AS (
  SELECT file_name, start_line, arg_min(substr(line, 7), line_no) FILTER (WHERE starts_with(line, '#index')) AS paper_id,
         trim(arg_min(substr(line, 3), line_no) FILTER (WHERE starts_with(line, '#t'))) AS year,
         trim(arg_min(substr(line, 3), line_no) FILTER (WHERE starts_with(line, '#c'))) AS venue
  FROM rl GROUP BY file_name, start_line),
papers AS (
  SELECT paper_id, CASE WHEN regexp_full_match(year, '[0-9]{{4}}') THEN year::INTEGER END AS year, nullif(venue, '') AS venue
  FROM (SELECT *, row_number() OVER (PARTITION BY paper_id ORDER BY file_name, start_line) AS place FROM records WHERE paper_id IS NOT NULL)
  WHERE place = 1),
recent AS (
  SELECT venue, y.year, count(*) AS papers FROM (SELECT DISTINCT year FROM papers) y
  JOIN papers p ON y.year - p.year IN (1, 2) WHERE venue IS NOT NULL GROUP BY ALL),
cited AS (
  SELECT d.venue, s.year, count(*) AS citations FROM (SELECT DISTINCT src, dst FROM ({EXTRACT_CITATIONS_SQL})) e
  JOIN papers s ON s.paper_id = e.src JOIN papers d ON d.paper_id = e.dst WHERE s.year - d.year IN (1, 2) GROUP BY ALL)
SELECT venue, year, papers, coalesce(citations, 0)::BIGINT AS citations, coalesce(citations, 0) / papers AS impact
FROM recent LEFT JOIN cited USING (venue, year)
"""

FILL_MISSING_RANKS_SQL = (
    "SELECT id AS paper_id, in_degree, score FROM (" + unrolled_pagerank_sql(EXTRACT_CITATIONS_SQL) + ")"
)

LABEL_RANKS_SQL = f"""
SELECT f.paper_id, t.title, f.in_degree, f.score
FROM ({FILL_MISSING_RANKS_SQL}) f JOIN ({EXTRACT_PAPER_TITLES_SQL}) t USING (paper_id)
"""

TOP_PAPERS_SQL = f"""
SELECT row_number() OVER (ORDER BY round(score, 12) DESC, in_degree DESC, title DESC, paper_id)::INTEGER AS pos,
       title, in_degree, score
FROM ({LABEL_RANKS_SQL})
ORDER BY pos LIMIT 10
"""

CITATION_RANK_JOB_SQL = f"SELECT title, in_degree, score FROM ({TOP_PAPERS_SQL})"

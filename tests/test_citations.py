"""Citations: record grouping, papers and edges, weights, PageRank rounds and the top papers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import assert_same, duck, rows_of
from quarry.operators import graph
from quarry.operators import pagerank as pr
from quarry.plans import citations as plan
from quarry.sources import papers as src

# Made-up citation records for the tests.
RECORDS = """#*Alpha
#indexA
#%B
#%C
#%C
#!The next line is part of the abstract.
#%E

#*Beta
#indexB
#%C

#*Gamma
#indexC
#%B
#%D

#*Delta
#indexD

#*Epsilon
#indexE

#*No id""".split("\n")


def lines_df(spark, lines, file_name="c.txt"):
    return spark.createDataFrame(
        [(file_name, i + 1, line) for i, line in enumerate(lines)], "file_name string, line_no long, line string"
    )


def test_small_case(spark, tmp_path):
    lines = lines_df(spark, ["preamble"] + RECORDS)
    papers = src.scan_papers(lines)
    assert rows_of(src.extract_paper_titles(papers)) == [
        ("A", "Alpha"), ("B", "Beta"), ("C", "Gamma"), ("D", "Delta"), ("E", "Epsilon"),
    ]
    edges = src.extract_citations(papers)
    assert rows_of(edges) == [("A", "B"), ("A", "C"), ("A", "C"), ("B", "C"), ("C", "B"), ("C", "D")]
    assert graph.vertex_count(edges) == 4
    weights = {(r.src, r.dst): r.weight for r in pr.edge_weights(edges).collect()}
    assert weights == pytest.approx({("A", "B"): 1 / 20, ("A", "C"): 3 / 80, ("B", "C"): 1.0, ("C", "B"): 1.0})
    r1 = {r.id: r.score for r in pr.first_round(pr.edge_weights(edges), 4).collect()}
    assert r1 == pytest.approx({"C": 0.25796875, "B": 0.260625})
    ranks, n = pr.weighted_pagerank(edges, str(tmp_path / "state"))
    filled = {r.id: (r.in_degree, r.score) for r in pr.fill_missing_ranks(ranks, graph.in_degrees(edges), n).collect()}
    assert filled["C"][0] == 3 and filled["C"][1] == pytest.approx(0.252460930)
    assert filled["B"][0] == 2 and filled["B"][1] == pytest.approx(0.251845698)
    assert filled["D"] == (1, pytest.approx(0.0375))
    assert "A" not in filled


def test_records_text_and_empty_records(spark):
    lines = lines_df(spark, ["junk", "#*T", "#indexX", "", "#*", "#*U", "line"])
    got = rows_of(src.scan_records(lines))
    assert got == [("c.txt", 2, "T\n#indexX"), ("c.txt", 6, "U\nline")]


def test_records_cross_line_buckets(spark):
    lines = lines_df(spark, RECORDS)
    small_buckets = src._record_starts(lines, lines_per_bucket=3)
    starts = {r.line_no: r.start_line for r in small_buckets.collect()}
    assert starts[7] == 1 and starts[12] == 9 and starts[21] == 21


def test_resume_after_stop(spark, tmp_path):
    edges = src.extract_citations(src.scan_papers(lines_df(spark, RECORDS)))
    state = str(tmp_path / "state")
    pr.weighted_pagerank(edges, state, rounds=4)
    resumed, _ = pr.weighted_pagerank(edges, state, rounds=10)
    fresh, _ = pr.weighted_pagerank(edges, str(tmp_path / "fresh"), rounds=10)
    for other in ({"damping": 0.5}, {"edges": edges.limit(3)}):
        with pytest.raises(ValueError, match="other edges"):
            pr.weighted_pagerank(**{"edges": edges, "state_dir": state, **other})
    assert rows_of(resumed) == rows_of(fresh)


def test_job_stopped_between_outputs_finishes(spark, tmp_path, monkeypatch):
    lines = lines_df(spark, ["#*A", "#index1", "#%2", "#*B", "#index2", "#%1", "#%3", "#*C", "#index3"])
    out, state = str(tmp_path / "out"), str(tmp_path / "state")
    write, begun = plan.write_lines_once, []

    def stop_at_second(rows, path, state_dir, name):
        begun.append(name)
        if len(begun) == 2:
            # as a stop leaves it: begun, with unfinished work only
            (tmp_path / "state" / "outputs" / name).touch()
            (tmp_path / "out" / name / "_temporary").mkdir(parents=True)
            raise KeyboardInterrupt
        return write(rows, path, state_dir, name)

    monkeypatch.setattr(plan, "write_lines_once", stop_at_second)
    with pytest.raises(KeyboardInterrupt):
        plan.citation_rank_job_of(lines, out, state)
    monkeypatch.setattr(plan, "write_lines_once", write)
    written = {p.name for p in (tmp_path / "out" / begun[0]).iterdir()}
    done = plan.citation_rank_job_of(lines, out, state)
    assert {p.name for p in (tmp_path / "out" / begun[0]).iterdir()} == written
    assert sorted(r.value for r in spark.read.text(done.edges_path).collect()) == ["(1,2)", "(2,1)", "(2,3)"]
    assert spark.read.text(done.top_path).count() == 3 and spark.read.text(done.distribution_path).count() > 0
    with pytest.raises(FileExistsError):
        plan.citation_rank_job_of(lines, out, str(tmp_path / "other state"))


def test_links_of_a_hub_are_split(spark):
    edges = spark.range(4000).selectExpr("if(id % 3 = 0, 1, id % 997) as src", "id % 997 as dst")
    weights = pr.edge_weights(edges)
    ranks = pr.first_round(weights, 997)
    hubs = pr.hub_parts(weights, 100)
    assert [r.src for r in hubs.collect()] == [1]
    split = pr.by_source(weights, 16, hubs)
    sizes = [r["count"] for r in split.groupBy(F.spark_partition_id()).count().collect()]
    assert max(sizes) < 0.5 * weights.where("src = 1").count()
    plain = {r.id: r.score for r in pr.next_round(pr.by_source(weights, 4), ranks, 997).collect()}
    assert {r.id: r.score for r in pr.next_round(split, ranks, 997, hubs=hubs).collect()} == pytest.approx(plain)


@pytest.mark.parametrize(
    "query,sql",
    [
        (plan.scan_records, plan.SCAN_RECORDS_SQL),
        (plan.scan_papers, plan.SCAN_PAPERS_SQL),
        (plan.extract_paper_titles, plan.EXTRACT_PAPER_TITLES_SQL),
        (plan.extract_citations, plan.EXTRACT_CITATIONS_SQL),
        (plan.citation_in_degrees, plan.CITATION_IN_DEGREES_SQL),
        (plan.citation_out_degrees, plan.CITATION_OUT_DEGREES_SQL),
        (plan.citation_degree_distribution, plan.CITATION_DEGREE_DISTRIBUTION_SQL),
        (plan.edge_weights, plan.EDGE_WEIGHTS_SQL),
        (plan.pagerank_step, plan.PAGERANK_STEP_SQL),
        (plan.weighted_pagerank, plan.WEIGHTED_PAGERANK_SQL),
        (plan.fill_missing_ranks, plan.FILL_MISSING_RANKS_SQL),
        (plan.label_ranks, plan.LABEL_RANKS_SQL),
        (plan.top_papers, plan.TOP_PAPERS_SQL),
        (plan.citation_rank_job, plan.CITATION_RANK_JOB_SQL),
    ],
)
def test_against_sql(spark, sf_dir, query, sql):
    assert_same(query(spark, sf_dir), duck(sf_dir), sql)

"""Jobs over raw lines and links: small worked cases, and the same results as SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import assert_same, duck, rows_of
from quarry.operators import pagerank
from quarry.operators.components import components
from quarry.operators.visits import page_steps, visits
from quarry.plans import access, books, citations, flights, links, streams
from quarry.plans.text_files import load_text_tables
from quarry.sources.access_log import scan_pages
from quarry.streaming.traffic import hourly_traffic


def lines_df(spark, lines):
    return spark.createDataFrame([("f", n, line) for n, line in enumerate(lines, 1)], "file_name string, line_no long, line string")


def test_visits_end_after_a_long_pause(spark):
    start = dt.datetime(2019, 3, 1, 23, 40)
    minutes = [0, 0, 30, 61, 90]
    rows = [("a", start + dt.timedelta(minutes=m)) for m in minutes] + [("b", start)]
    got = rows_of(visits(spark.createDataFrame(rows, "ip string, ts timestamp")))
    at = [start + dt.timedelta(minutes=m) for m in minutes]
    assert got == [("a", at[0], at[2], 3), ("a", at[3], at[4], 2), ("b", start, start, 1)]


def test_departure_delays(spark):
    def flight(delay, dest="LAX"):
        return ",".join(["2018", "7", *"......", "AA", *"......", delay, "JFK", dest])

    lines = lines_df(spark, [*map(flight, ("-5", "0", "10", "NA")), flight("99", "NA"), "short"])
    assert rows_of(flights.departure_delays_of(lines)) == [("AA", "JFK", 4, 3, pytest.approx(5 / 3), 10)]


def test_hourly_traffic_skips_lines_without_outcome(spark):
    start = "10.0.0.1 - - [07/Aug/2019:08:17:03 +0530] "
    ends = ['"GET /a HTTP/1.1" 200 5', '"GET /a HTTP/1.1" 503 - "-" "agent"', '"GET /a" 20 5', '"GET /a" 200 5x', ""]
    got = rows_of(hourly_traffic(lines_df(spark, [start + end for end in ends])))
    assert got == [(dt.datetime(2019, 8, 7, 2), 2, 1, 5)]


def test_author_impact(spark):
    """Made-up papers P1 to P4 of one author with 3, 2, 1 and 0 citing papers."""
    cited = {"P1": 3, "P2": 2, "P3": 1, "P4": 0}
    lines = [x for p in cited for x in ("#*T", "#@ Ann Lee ,, Bo", f"#index{p}", "")]
    for n in range(3):
        lines += ["#*C", f"#indexC{n}", *(f"#%{p}" for p, k in cited.items() if n < k), "#%P1"]
    assert rows_of(citations.author_impact_of(lines_df(spark, lines))) == [("Ann Lee", 4, 6, 2), ("Bo", 4, 6, 2)]


def test_groups_and_components(spark):
    pairs = [(1, 2), (2, 1), (2, 3), (3, 2), (9, 9), (5, 6), (7, 8), (8, 7)]
    edges = spark.createDataFrame(pairs, "src long, dst long")
    assert rows_of(links.mutual_groups_of(edges)) == [(1, 1, 3), (2, 1, 3), (3, 1, 3), (7, 7, 2), (8, 7, 2), (9, 9, 1)]
    chain = spark.range(1, 200).selectExpr("id as a", "id + 1 as b")
    assert {r.component for r in components(chain).collect()} == {1}
    assert components(edges.limit(0).toDF("a", "b")).count() == 0


def test_text_tables(spark, tmp_path):
    def text(*lines):
        return spark.createDataFrame([(line,) for line in lines], "line string")

    out = str(tmp_path / "out")
    sources = {
        "links": text("1 2", "1 2", "x 3", "4"),
        "plays": text("1 2 3.5", "1 2 NaN", "1 2 "),
        "aliases": text("1\t2", "0\t0", "3"),
        "ratings": text("1,2,4.5,", "1,2,,7", "1,2,9.0,7"),
    }
    counts = load_text_tables(sources, out)
    assert rows_of(counts) == [("aliases", 3, 1, 2), ("links", 4, 2, 2), ("plays", 3, 1, 2), ("ratings", 3, 2, 1)]
    assert rows_of(spark.read.parquet(f"{out}/ratings")) == [(1, 2, 4.5, None), (1, 2, 9.0, 7)]
    assert ("x 3", "links") in rows_of(spark.read.parquet(f"{out}/rejected"))
    with pytest.raises(FileExistsError):
        load_text_tables(sources, out)


def test_impact_of_a_venue(spark):
    # Four made-up papers of two years, cited six times from the next; one record is repeated.
    def record(n, year, venue, *cited):
        return [f"#*Paper {n}", f"#t {year}", f"#c{venue} ", f"#index{n}", *(f"#%{c}" for c in cited), ""]

    lines = [line for n in range(4) for line in record(n, 2005 + n % 2, "V")]
    lines += record(10, 2007, "W", 0, 1, 2, 3, 3) + record(11, 2007, "W", 0, 1, 10) + record(11, 2007, "W", 0, 1, 10) + record(12, "x", "V", 0)
    numbered = spark.createDataFrame([("a", n, line) for n, line in enumerate(lines)], "file_name string, line_no long, line string")
    assert rows_of(citations.venue_impact_of(numbered)) == [("V", 2006, 2, 0, 0.0), ("V", 2007, 4, 6, 1.5)]


def test_steps_cross_days_but_not_long_pauses(spark):
    rows = [("a", "23:50", 1, "/x"), ("b", "00:10", 2, "/y"), ("b", "00:10", 3, "/x"), ("b", "00:41", 4, "/z")]
    lines = [
        (name, n, f'10.0.0.1 - - [0{1 + (name == "b")}/Aug/2019:{time}:00 +0000] "GET {page}?q=1 HTTP/1.1" 200 5') for name, time, n, page in rows
    ]
    found = page_steps(scan_pages(spark.createDataFrame([*lines, ("b", 5, "no request")], "file_name string, line_no long, line string")))
    assert rows_of(found) == [("/x", "/y", 1, 1.0), ("/y", "/x", 1, 1.0)]


def test_weights_are_not_shuffled_again(spark):
    edges = spark.range(300).selectExpr("id % 20 as src", "id % 17 as dst")
    weights = pagerank.by_source(pagerank.edge_weights(edges), 4)
    ranks = spark.range(20).selectExpr("id", "0.05D as score")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = pagerank.next_round(weights, ranks, 20)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("Exchange hashpartitioning") == 2, plan


@pytest.mark.parametrize(
    "query,sql",
    [
        (access.access_visits_job, access.ACCESS_VISITS_SQL),
        (flights.departure_delay_job, flights.DEPARTURE_DELAYS_SQL),
        (access.page_steps_job, access.PAGE_STEPS_SQL),
        (citations.author_h_index_job, citations.AUTHOR_H_INDEX_SQL),
        (citations.venue_impact_job, citations.VENUE_IMPACT_SQL),
        (citations.citation_vertex_ranks_by_round, citations.RANKS_BY_ROUND_SQL),
        (links.mutual_link_groups_job, links.MUTUAL_LINK_GROUPS_SQL),
        (books.book_keywords_job, books.BOOK_KEYWORDS_SQL),
        (streams.hourly_traffic_stream, access.HOURLY_TRAFFIC_SQL),
    ],
)
def test_against_sql(spark, sf_dir, query, sql):
    assert_same(query(spark, sf_dir), duck(sf_dir), sql)

"""Books: tokenising, trigram counts, top lists, the estimator and the partitioned book table."""

from __future__ import annotations

import pytest

from conftest import assert_same, duck, rows_of
from quarry.operators import ngrams as ng
from quarry.plans import books as plan


def lines_df(spark, lines, book="b.txt"):
    return spark.createDataFrame(
        [(book, i + 1, line) for i, line in enumerate(lines)], "book_name string, line_no long, line string"
    )


def test_small_case(spark):
    df = lines_df(spark, ["Red fox runs. Red fox runs!", "red fox? runs far", ""])
    assert rows_of(ng.ngram_counts(df, 3)) == [("fox runs red", 1), ("red fox runs", 2), ("runs red fox", 1)]


def test_word_rules(spark):
    # Made-up lines exercising the word rules.
    df = lines_df(spark, ["Don't be WELL-MET at 3.5 o’clock -- “quoted” a--b end.", "?!", "Élan vital! Ça va?"])
    got = {r.line_no: r.sentences for r in ng.tokenize(df).collect()}
    assert got[1] == [["don't", "be", "well-met", "at", "3.5", "o’clock", "quoted", "a", "b", "end"]]
    assert got[2] == []
    assert got[3] == [["élan", "vital"], ["ça", "va"]]


def test_top_array_of_empty_table(spark):
    rows = ng.top_ngrams_array(lines_df(spark, []), 3, 10).collect()
    assert len(rows) == 1 and rows[0].ngrams == []


@pytest.mark.parametrize("capacity", [50, 4096])
def test_estimator_bounds(spark, sf_dir, capacity):
    lines = plan._lines(spark, sf_dir)
    exact = {r.ngram: r.n for r in ng.ngram_counts(lines, 3).collect()}
    total = sum(exact.values())
    tenth = sorted(exact.values(), reverse=True)[9]
    est = ng.approx_top_ngrams(lines, 3, 10, capacity=capacity).collect()
    slack = total / (capacity + 1)
    assert len(est) <= 10
    for r in est:
        assert exact[r.ngram] - slack <= r.estfrequency <= exact[r.ngram]
    returned = {r.ngram for r in est}
    assert all(g in returned for g, c in exact.items() if c > tenth + 2 * slack)
    assert all(exact[g] >= tenth - 2 * slack for g in returned)


@pytest.mark.parametrize(
    "query,sql",
    [
        (plan.tokenize_sentences, plan.TOKENIZE_SENTENCES_SQL),
        (plan.trigram_counts, plan.TRIGRAM_COUNTS_SQL),
        (plan.top_ngrams, plan.TOP_NGRAMS_SQL),
        (plan.top_ngrams_array, plan.TOP_NGRAMS_ARRAY_SQL),
        (plan.top_trigrams_per_book, plan.TOP_TRIGRAMS_PER_BOOK_SQL),
        (plan.load_partitioned_text, plan.LOAD_PARTITIONED_TEXT_SQL),
        (plan.book_trigram_job, plan.TOP_NGRAMS_SQL),
    ],
)
def test_against_sql(spark, sf_dir, query, sql):
    assert_same(query(spark, sf_dir), duck(sf_dir), sql)

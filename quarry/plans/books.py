"""Books: a table of lines partitioned by book, sentence splitting and word trigram counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import SENTENCE_BREAK
from quarry.operators import ngrams as ng
from quarry.operators.grouping import top_k_per_group
from quarry.session import materialize, work_dir
from quarry.sources.sinks import write_table
from quarry.sources.tables import read_table
from quarry.sources.text_lines import load_partitioned_text as load_books
from quarry.sources.text_lines import read_partitioned_text

N = 3
K = 10


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "book_lines")


def tokenize_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every book line lower-cased and split into sentences of words."""
    return ng.tokenize(_lines(spark, data_dir))


def trigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact count of every word trigram over all books."""
    return ng.ngram_counts(_lines(spark, data_dir), N)


def top_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten commonest trigrams over all books."""
    return ng.top_ngrams(_lines(spark, data_dir), N, K)


def top_ngrams_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten commonest trigrams as one array value."""
    return ng.top_ngrams_array(_lines(spark, data_dir), N, K)


def approx_top_trigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten commonest trigrams estimated with bounded memory per task."""
    return ng.approx_top_ngrams(_lines(spark, data_dir), N, K)


def top_trigrams_per_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten commonest trigrams of each book."""
    return ng.top_ngrams_per_group(_lines(spark, data_dir), ["book_name"], N, K)


def load_partitioned_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the books into a new table partitioned by book name and read it back as (line, book_name)."""
    table = work_dir(spark, "books")
    load_books(_lines(spark, data_dir), table)
    return read_partitioned_text(spark, table).select("line", "book_name")


def book_trigram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load books into a partitioned table, then the ten commonest trigrams over the table."""
    table = work_dir(spark, "books")
    load_books(_lines(spark, data_dir), table)
    return ng.top_ngrams(read_partitioned_text(spark, table), N, K)


def keywords_of(lines: DataFrame, k: int = K) -> DataFrame:
    """The ``k`` words that most set each book apart: ``(book_name, pos, word, n, score)``.

    A word scores its count in the book times the logarithm of all books over
    those with the word, so a word of every book never counts. Equal scores go
    in the order of the words.
    """
    books = lines.select("book_name").distinct().count()
    words = ng.tokenize(lines).select("book_name", F.explode(F.flatten("sentences")).alias("word"))
    counts = materialize(words.groupBy("book_name", "word").agg(F.count(F.lit(1)).alias("n")))
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("books")).where(F.col("books") < books)
    scored = counts.join(spread, "word").withColumn("score", F.col("n") * F.log(F.lit(float(books)) / F.col("books")))
    top = top_k_per_group(scored, ["book_name"], [F.desc(F.round("score", 9)), "word"], k)
    return top.select("book_name", F.col("pos").cast("int"), "word", "n", "score")


def book_keywords_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Book text to the ten words that most set each book apart, written to a new folder."""
    return write_table(keywords_of(_lines(spark, data_dir)), out_dir or work_dir(spark, "book-keywords"))


# ---------------------------------------------------------------- reference SQL

_WORDS_SQL = r"""regexp_extract_all(c, '[\p{L}\p{N}]+(?:[''’.\-][\p{L}\p{N}]+)*')"""

TOKENIZE_SENTENCES_SQL = f"""
SELECT book_name, line_no,
       list_filter(list_transform(string_split_regex(lower(line), '{SENTENCE_BREAK}'), lambda c: {_WORDS_SQL}),
                   lambda w: len(w) > 0) AS sentences
FROM book_lines
"""

TRIGRAM_ROWS_SQL = f"""
SELECT book_name, unnest(list_transform(range(1, len(s) - 1), lambda i: array_to_string(s[i:i + 2], ' '))) AS ngram
FROM (SELECT book_name, unnest(sentences) AS s FROM ({TOKENIZE_SENTENCES_SQL}))
WHERE len(s) >= 3
"""

TRIGRAM_COUNTS_SQL = f"SELECT ngram, count(*)::BIGINT AS n FROM ({TRIGRAM_ROWS_SQL}) GROUP BY ngram"

TOP_NGRAMS_SQL = f"""
SELECT ngram, n::DOUBLE AS estfrequency FROM ({TRIGRAM_COUNTS_SQL}) ORDER BY n DESC, ngram LIMIT 10
"""

TOP_NGRAMS_ARRAY_SQL = f"""
SELECT coalesce(list({{'ngram': string_split(ngram, ' '), 'estfrequency': estfrequency}}
                     ORDER BY estfrequency DESC, ngram), []) AS ngrams
FROM ({TOP_NGRAMS_SQL})
"""

TOP_TRIGRAMS_PER_BOOK_SQL = f"""
SELECT book_name, pos, ngram, n FROM (
  SELECT book_name, ngram, n, row_number() OVER (PARTITION BY book_name ORDER BY n DESC, ngram)::INTEGER AS pos
  FROM (SELECT book_name, ngram, count(*)::BIGINT AS n FROM ({TRIGRAM_ROWS_SQL}) GROUP BY book_name, ngram))
WHERE pos <= 10
"""

LOAD_PARTITIONED_TEXT_SQL = "SELECT line, book_name FROM book_lines"

BOOK_KEYWORDS_SQL = f"""
WITH w AS (SELECT book_name, unnest(flatten(sentences)) AS word FROM ({TOKENIZE_SENTENCES_SQL})),
c AS (SELECT book_name, word, count(*)::BIGINT AS n FROM w GROUP BY ALL),
s AS (SELECT *, n * ln((SELECT count(DISTINCT book_name) FROM book_lines) / (count(*) OVER (PARTITION BY word))) AS score FROM c)
SELECT book_name, pos, word, n, score FROM (
  SELECT *, row_number() OVER (PARTITION BY book_name ORDER BY round(score, 9) DESC, word)::INTEGER AS pos
  FROM s WHERE score > 0)
WHERE pos <= 10
"""

"""Sentence and word splitting, and word n-grams, as array expressions.

A line is lower-cased, then cut into sentences after every ``!`` or ``?``
(a full stop does not end a sentence). A word is a maximal run of letters and
digits, where an apostrophe (``'`` or ``’``), a full stop or a hyphen standing
between two letters or digits stays inside the word: ``don't``, ``well-met``
and ``3.5`` are single words. Every other character separates words.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SENTENCE_BREAK = "[!?]"
WORD_PATTERN = r"[\p{L}\p{N}]+(?:['’.\-][\p{L}\p{N}]+)*"


def sentences(line: Column) -> Column:
    """``ARRAY<ARRAY<STRING>>``: the non-empty sentences of a line, each as its list of words."""
    chunks = F.split(F.lower(line), SENTENCE_BREAK, -1)
    words = F.transform(chunks, lambda c: F.regexp_extract_all(c, F.lit(WORD_PATTERN), 0))
    return F.filter(words, lambda w: F.size(w) > 0)


def ngrams(sents: Column, n: int = 3) -> Column:
    """``ARRAY<STRING>``: every run of ``n`` consecutive words inside one sentence, joined by spaces."""
    long_enough = F.filter(sents, lambda s: F.size(s) >= n)
    per_sentence = F.transform(
        long_enough,
        lambda s: F.transform(F.sequence(F.lit(1), F.size(s) - (n - 1)), lambda i: F.array_join(F.slice(s, i, n), " ")),
    )
    return F.flatten(per_sentence)

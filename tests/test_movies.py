"""Watch lists: parsing, exact co-rated pairs by prefix filtering, and ordered output."""

from __future__ import annotations

import itertools
import random

import pytest

from quarry.operators import grouping
from pyspark.sql import functions as F
from conftest import  rows_of
from quarry.sources import movies as src


def lists_df(spark, lines):
    return spark.createDataFrame([(i + 1, l) for i, l in enumerate(lines)], "line_no long, line string")


def test_dirty_list_lines(spark):
    users = lists_df(spark, ["7\t 5 # 6#x##", "8 9#10", "9\t", "x\t1", "7\t5"])
    assert rows_of(src.scan_user_items(users)) == [(7, 5), (7, 5), (7, 6)]


def brute_force(lists, titles, threshold):
    counts = {}
    tcount = {}
    for item, title in titles:
        tcount.setdefault(item, []).append(title)
    for (ua, ia), (ub, ib) in itertools.product(lists, lists):
        if ia == ib and ua < ub and ia in tcount:
            key = (ua, ub)
            n, names = counts.get(key, (0, set()))
            counts[key] = (n + len(tcount[ia]), names | set(tcount[ia]))
    return sorted(
        ((a, b, n, tuple(sorted(names))) for (a, b), (n, names) in counts.items() if n > threshold), key=repr
    )


@pytest.mark.parametrize("size", [0, 1, 1000])
def test_sorted_rows_are_numbered_in_order(spark, size):
    rows = spark.range(size).select((F.col("id") % 3).alias("n"), (F.col("id") * 7919 % 1009).alias("a"))
    got = [(r.n, r.a, r.seq) for r in grouping.sorted_and_numbered(rows, [-F.col("n"), F.col("a")]).collect()]
    assert got == [(n, a, seq) for seq, (n, a) in enumerate(sorted(((r.n, r.a) for r in rows.collect()), key=lambda r: (-r[0], r[1])), 1)]

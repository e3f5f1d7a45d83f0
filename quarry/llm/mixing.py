"""Mix sources of a corpus to target weights by systematic sampling.

Every document of a source expects the same number of copies, target over size.
The running sum of these over the source, from one random start, passes a whole
number once for each copy taken. With the documents in order of size, neighbours
make up for each other, so the words taken come near the target. The order needs
no global sort: the running sum at a document follows from how many smaller ones
its source has.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.numbering import numbered
from quarry.llm.tables import read, with_row_keys
from quarry.session import stored

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: No source takes more than this many times its own words.
MOST_REPEATS = 3
SEED = 5
#: Random starts that are tried; the one that meets a source's target best is used.
STARTS = 32


def word_count(text: str = "text") -> F.Column:
    """The number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Share all words among sources by weight, none above ``most_repeats`` times its own.

    Takes ``key``, ``source_size``, ``place`` of each source and adds ``target``.
    What a full source cannot take goes to the others by weight. Sources fill up
    in the order of their room for each unit of weight, so one pass in that order
    finds which are full.
    """
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    room = F.col("source_size") * most_repeats
    by_room = Window.orderBy(F.col("room") / F.col("weight"), "place")
    everything = Window.partitionBy()
    before, after = by_room.rowsBetween(Window.unboundedPreceding, -1), by_room.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("room").over(before), F.lit(0))
    shares = (
        sizes.withColumn("weight", weight)
        .withColumn("room", room)
        .withColumn("share", left / F.sum("weight").over(after))
        .withColumn("open", F.col("share") * F.col("weight") < F.col("room"))
    )
    level = F.min(F.when(F.col("open"), F.struct(F.col("room") / F.col("weight"), "place", "share"))).over(everything)["share"]
    target = F.least(F.col("room").cast("double"), F.coalesce(level * F.col("weight"), F.col("room").cast("double")))
    return shares.select("key", "source_size", target.alias("target"))


def copies_to_take(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS, keys: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, ``size``, ``source_size``, ``target`` and ``copies`` of every row.

    A null source is a source of its own, last in order. Texts that are null or
    have no words have size 0 and take part like others. Rows that repeat are
    documents of their own; columns named in ``keys`` tell them apart and are kept.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("none"))
    sized = stored(docs.select("doc_id", *keys, key.alias("key"), word_count().alias("size")), "sizes")
    of_size = sized.groupBy("key", "size").agg(F.count("*").alias("alike"))
    sources = of_size.groupBy("key").agg(F.sum(F.col("size") * F.col("alike")).alias("source_size"))
    # "=" sorts before "n", so the source without a name comes last
    placed = sources.withColumn("place", F.row_number().over(Window.orderBy("key")) - 1)
    targets = source_targets(placed, weights, most_repeats)

    smaller = Window.partitionBy("key").orderBy("size").rowsBetween(Window.unboundedPreceding, -1)
    starts = of_size.withColumn("smaller", F.coalesce(F.sum("alike").over(smaller), F.lit(0)))
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    draws = random.Random(SEED)
    offsets = [draws.random() for _ in range(STARTS)]

    def crossed(first: F.Column, last: F.Column, offset: F.Column) -> F.Column:
        """Whole numbers that the running sum passes from one document to another."""
        return F.floor(last * F.col("expected") + offset) - F.floor(first * F.col("expected") + offset)

    by_source = starts.join(targets, "key").withColumn("expected", expected)
    begin, end = F.col("smaller"), F.col("smaller") + F.col("alike")
    missed = [F.abs(F.sum(crossed(begin, end, F.lit(o)) * F.col("size")) - F.first("target")) for o in offsets]
    best = F.array_min(F.array(*(F.struct(m.alias("missed"), F.lit(o).alias("start")) for m, o in zip(missed, offsets))))
    chosen = by_source.groupBy("key").agg(best["start"].alias("start"))
    plan = by_source.join(chosen, "key").select("key", "size", "smaller", "source_size", "target", "expected", "start")

    position = F.col("smaller") + F.col("number")
    return (
        numbered(sized, ["key", "size"], ["doc_id"], "number", keys)
        .join(plan, ["key", "size"])
        .withColumn("copies", crossed(position, position + 1, F.col("start")))
        .select("doc_id", *keys, "size", "source_size", "target", "copies")
    )


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """The documents of the mix, all columns kept, each as often as it is taken."""
    rows = with_row_keys(docs)
    taken = copies_to_take(rows, weights, most_repeats, ("_row",)).where("copies > 0").select("_row", F.col("copies").alias("_copies"))
    copy = F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))
    return rows.join(taken, "_row").withColumn("_copy", copy).select(docs.columns)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix takes, repeats counted."""
    taken = copies_to_take(read(spark, folder, "documents"))
    return taken.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))

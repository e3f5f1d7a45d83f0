"""Pairs of users are looked at in tiles; only the wanted ones become rows."""

from __future__ import annotations

import random
import time
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from quarry.session import stored


def made_ratings(spark, users=60):
    """Made-up ratings: everyone rated movie 0, and several others by a hash."""
    pairs = spark.range(users).withColumn("item_id", F.explode(F.sequence(F.lit(0), F.lit(40)).cast("array<long>")))
    kept = pairs.where("item_id = 0 or pmod(xxhash64(id, item_id), 4) = 0")
    return kept.selectExpr("id as user_id", "item_id", "cast(1 + pmod(hash(id, item_id), 5) as double) as rating")


def rows_after_tiles(df) -> str:
    """The steps of a plan that follow the comparison in tiles."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" in plan
    return plan[: plan.index("MapInArrow")]


def test_stored_tables_leave_no_shuffle_files(spark):
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()

    def shuffled() -> set[Path]:
        return {file for folder in folders for file in Path(folder).rglob("shuffle_*.data")}

    before = shuffled()
    rows = stored(spark.range(1000).repartition(3, "id"), "spread")
    for _ in range(50):
        if not (left := shuffled() - before):
            break
        time.sleep(0.1)
    assert not left and rows.count() == 1000

"""Tables partitioned by a key whose partitions are replaced by newer loads, with nothing deleted.

Every load writes its rows to a folder of its own, ``<table>/_load=<id>``, with one
partition for each key. A manifest table then takes up which keys the load holds, in
one file, which is there as a whole or not at all. Readers go by the manifest: of each
key they take the newest load listed there. So reloading a key replaces its rows, a
load that stopped half-way is never read, a key without any rows still counts as
loaded, and only folders of loads that are in use are listed.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import path_exists

LOAD_COL = "_load"


def new_load_id() -> str:
    """A load id that sorts by creation time."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def append_load(
    df: DataFrame, table_path: str, key_col: str, load_id: str | None = None, keys: DataFrame | None = None
) -> str:
    """Write ``df`` as a new load of every key it contains; returns the load id.

    ``keys`` names in ``key_col`` the keys that count as loaded if some of them have no rows.
    """
    load_id = load_id or new_load_id()
    folder = f"{table_path}/{LOAD_COL}={load_id}"
    df.write.partitionBy(key_col).parquet(folder)
    if keys is None:
        keys = df.sparkSession.read.schema(df.schema).parquet(folder)
    entries = keys.select(F.col(key_col).cast("string").alias("key"), F.lit(load_id).alias("load")).distinct()
    # one file, so that readers see all of its keys or none
    entries.coalesce(1).write.mode("append").parquet(_manifest(table_path))
    return load_id


def _manifest(table_path: str) -> str:
    return f"{table_path}/_manifest"


def latest_loads(spark: SparkSession, table_path: str) -> DataFrame:
    """``(key, load)``: every loaded key and the id of its newest load."""
    schema = "key string, load string"
    if not path_exists(spark, _manifest(table_path)):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(_manifest(table_path)).groupBy("key").agg(F.max("load").alias("load"))


def read_latest(spark: SparkSession, table_path: str, key_col: str, schema: T.StructType) -> DataFrame:
    """The newest load of every key; ``schema`` lists the data columns and ``key_col``."""
    latest = latest_loads(spark, table_path)
    folders = [f"{table_path}/{LOAD_COL}={row.load}" for row in latest.select("load").distinct().collect()]
    if not folders:
        return spark.createDataFrame([], schema)
    full = T.StructType([*schema.fields, T.StructField(LOAD_COL, T.StringType())])
    rows = spark.read.schema(full).option("basePath", table_path).parquet(*sorted(folders))
    newest = (rows[LOAD_COL] == latest["load"]) & rows[key_col].cast("string").eqNullSafe(latest["key"])
    return rows.join(latest, newest, "left_semi").select(*schema.names)

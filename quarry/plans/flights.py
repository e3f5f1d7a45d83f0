"""Flights: valid flight lines per route and the most frequent destination per carrier and origin."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.grouping import most_frequent, sort_within_groups, top_k
from quarry.session import materialize, path_exists, stored, work_dir
from quarry.sources import flights as src
from quarry.sources.sinks import key_value_line, write_key_value_text, write_lines, write_table
from quarry.sources.tables import read_table
from quarry.sources.versioned import append_load, latest_loads, read_latest

ROUTE_KEYS = ("carrier", "origin", "dest")
GROUP_KEYS = ("carrier", "origin")


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flight_lines")


def scan_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw flight lines split into carrier, origin and destination (headers and markers kept)."""
    return src.scan_flights(_lines(spark, data_dir))


def filter_valid_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flight rows without header or missing-value markers."""
    return src.filter_valid_flights(scan_flights(spark, data_dir))


def route_counts_of(lines: DataFrame) -> DataFrame:
    """Valid lines per (carrier, origin, dest) from raw lines.

    Each line is split once: the fields are extracted in one projection and
    the aggregation counts only the valid lines, so no row-level filter (which
    the optimizer would evaluate on a second copy of the split) is needed.
    Lines with fewer than 18 fields have a NULL destination and only form
    groups whose count is zero, which are dropped after the aggregation.
    """
    f = F.split(F.col("line"), ",", src.MIN_FIELDS + 1)
    fields = lines.select(*(F.get(f, i).alias(k) for i, k in zip((src.CARRIER_FIELD, src.ORIGIN_FIELD, src.DEST_FIELD), ROUTE_KEYS)))
    valid = F.col("dest").isNotNull() & src.is_valid_flight(F.col("carrier"), F.col("origin"), F.col("dest"))
    counts = fields.groupBy(*ROUTE_KEYS).agg(F.count(F.when(valid, F.lit(1))).alias("n"))
    return counts.where(F.col("n") > 0)


def route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of valid flight lines per route (carrier, origin, dest)."""
    return route_counts_of(_lines(spark, data_dir))


def most_frequent_dest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent destination per (carrier, origin); ties go to the smallest destination."""
    return most_frequent(route_counts(spark, data_dir), GROUP_KEYS, "dest")


def sort_within_groups_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route counts ordered by carrier, origin, dest, with each destination's position in its group."""
    return sort_within_groups(route_counts(spark, data_dir), GROUP_KEYS, ["dest"]).select(
        "carrier", "origin", "dest", "n", "pos"
    )


def busiest_routes(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` routes with the most valid flights over all carriers."""
    order = [F.desc("n"), "carrier", "origin", "dest"]
    return top_k(route_counts(spark, data_dir), order, k, pos="pos").select(
        F.col("pos").cast("int"), "carrier", "origin", "dest", "n"
    )


def sink_key_value_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the most frequent destinations as ``carrier origin<TAB>dest n`` lines; return the lines."""
    target = work_dir(spark, "most-frequent-dest-text")
    return write_key_value_text(most_frequent_dest(spark, data_dir), GROUP_KEYS, ("dest", "n"), target)


@dataclass
class TopDestinationOutput:
    """What :func:`top_destinations_job` produced."""

    rows: DataFrame
    malformed_lines: int
    output_path: str


def top_destinations_job(lines: DataFrame, output_path: str) -> TopDestinationOutput:
    """Raw flight lines -> most frequent destination per carrier and origin, written as key-value text.

    One scan classifies every line as kept, malformed (fewer than 18 fields)
    or dropped (marker rows and headers) and counts kept lines per route in
    the same aggregation. The per-route table is small (one row per route),
    so it is checkpointed and both the malformed count and the modes come from
    it. The target folder must not exist.
    """
    spark = lines.sparkSession
    if path_exists(spark, output_path):
        raise FileExistsError(output_path)
    f = F.split(F.col("line"), ",", src.MIN_FIELDS + 1)
    carrier, origin, dest = (F.get(f, i) for i in (src.CARRIER_FIELD, src.ORIGIN_FIELD, src.DEST_FIELD))
    status = (
        F.when(F.size(f) < src.MIN_FIELDS, F.lit("malformed"))
        .when(~src.is_valid_flight(carrier, origin, dest), F.lit("dropped"))
        .otherwise(F.lit("kept"))
    )
    kept = status == F.lit("kept")
    tallies = (
        lines.select(
            status.alias("status"),
            F.when(kept, carrier).alias("carrier"),
            F.when(kept, origin).alias("origin"),
            F.when(kept, dest).alias("dest"),
        )
        .groupBy("status", *ROUTE_KEYS)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    tallies = materialize(tallies)
    malformed = tallies.where(F.col("status") == "malformed").agg(F.sum("n")).first()[0] or 0
    modes = most_frequent(tallies.where(F.col("status") == "kept").drop("status"), GROUP_KEYS, "dest")
    write_lines(modes.select(key_value_line(GROUP_KEYS, ("dest", "n")).alias("value")), output_path)
    return TopDestinationOutput(modes, int(malformed), output_path)


def route_top_destination_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw flight files to the most frequent destination per carrier and origin, written as text."""
    out = top_destinations_job(_lines(spark, data_dir), work_dir(spark, "route-top-destination"))
    return out.rows


# ---------------------------------------------------------------- ingest


FLIGHT_COLUMNS = ("file_name", "line_no", "year", "month", "carrier", "origin", "dest")
LINES_PER_WRITE_TASK = 1 << 20


@dataclass
class IngestReport:
    """What one :func:`ingest_flight_files` call loaded; ``files`` has one ``file_name`` for each new file."""

    files: DataFrame
    table_path: str
    rejects_path: str

    @property
    def new_files(self) -> list[str]:
        """The names of the new files in order."""
        return sorted(row.file_name for row in self.files.collect())


FLIGHT_SCHEMA = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("carrier", T.StringType()),
        T.StructField("origin", T.StringType()),
        T.StructField("dest", T.StringType()),
        T.StructField("file_name", T.StringType()),
    ]
)
REJECT_SCHEMA = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("file_name", T.StringType()),
    ]
)


def ingest_flight_files(
    lines: DataFrame, table_path: str, rejects_path: str, reload: bool = False
) -> IngestReport:
    """Load raw flight lines into a typed flights table partitioned by source file.

    Only files not yet loaded are taken (all files in ``lines`` when ``reload``),
    whether or not they have a valid line. Each call appends one new load of its
    files; readers take the newest finished load of each file, so rerunning
    after a stop, or loading a file again, leaves exactly one row per
    ``(file_name, line_no)`` and deletes nothing. Invalid lines go to the
    reject table with a reason; rejects are written before rows, so a file that
    counts as loaded always has its rejects stored.
    """
    spark = lines.sparkSession
    pending = lines
    if not reload:
        done = latest_loads(spark, table_path).select(F.col("key").alias("file_name"))
        pending = lines.join(done, "file_name", "left_anti")
    files = stored(pending.select("file_name").distinct(), "new-flight-files")
    if files.isEmpty():
        return IngestReport(files, table_path, rejects_path)
    typed = src.typed_flight_rows(pending)

    def store(df: DataFrame, path: str) -> None:
        # One shuffle on (file, block of line numbers): every task holds at most
        # one block of one file, however large the file, and all copies of a
        # line meet in one task, where they are dropped without another shuffle.
        block = F.floor(F.col("line_no") / F.lit(LINES_PER_WRITE_TASK)).alias("_block")
        deduped = (
            df.select("*", block)
            .repartition("file_name", "_block")
            .dropDuplicates(["file_name", "_block", "line_no"])
            .drop("_block")
        )
        append_load(deduped, path, "file_name", keys=files)

    store(typed.where(F.col("reason").isNotNull()).select(*(f.name for f in REJECT_SCHEMA.fields)), rejects_path)
    store(typed.where(F.col("reason").isNull()).select(*(f.name for f in FLIGHT_SCHEMA.fields)), table_path)
    return IngestReport(files, table_path, rejects_path)


def read_flights_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The typed flights table (newest load of every file) in its column order."""
    return read_latest(spark, table_path, "file_name", FLIGHT_SCHEMA).select(*FLIGHT_COLUMNS)


def read_rejects_table(spark: SparkSession, rejects_path: str) -> DataFrame:
    """The rejected flight lines with their reason (newest load of every file)."""
    return read_latest(spark, rejects_path, "file_name", REJECT_SCHEMA).select("file_name", "line_no", "line", "reason")


def flight_files_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all flight files into a new typed flights table and return the table."""
    base = work_dir(spark, "flights-table")
    ingest_flight_files(_lines(spark, data_dir), f"{base}/flights", f"{base}/rejects")
    return read_flights_table(spark, f"{base}/flights")


def carrier_monthly_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid flight lines per (year, month, carrier), one aggregation over the raw lines.

    Year and month are fields 0 and 1 when they are whole numbers, else NULL
    (such lines still count, under a NULL year or month).
    """
    typed = src.typed_flight_rows(_lines(spark, data_dir))
    return typed.groupBy("year", "month", "carrier").agg(
        F.count(F.when(F.col("reason").isNull(), F.lit(1))).alias("n")
    ).where(F.col("n") > 0)


def departure_delays_of(lines: DataFrame) -> DataFrame:
    """``(carrier, origin, flights, departed, mean_delay, p90_delay)`` from raw lines.

    ``p90_delay`` is the smallest delay that nine in ten known delays do not
    exceed. Lines are counted per delay on the map side, so a busy airport sends
    one row for each distinct delay of a task, and the exact percentile comes from the counts.
    """
    tallies = src.filter_valid_flights(src.scan_departures(lines)).groupBy(*GROUP_KEYS, "delay").agg(F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy(*GROUP_KEYS)
    known = F.when(F.col("delay").isNotNull(), F.col("n"))
    upto = F.sum(known).over(group.orderBy("delay"))
    ranked = tallies.select("*", known.alias("known"), upto.alias("upto"), F.sum(known).over(group).alias("all_known"))
    return ranked.groupBy(*GROUP_KEYS).agg(
        F.sum("n").alias("flights"),
        F.coalesce(F.sum("known"), F.lit(0)).alias("departed"),
        (F.sum(F.col("delay") * F.col("known")) / F.sum("known")).alias("mean_delay"),
        F.min(F.when(F.col("upto") * 10 >= F.col("all_known") * 9, F.col("delay"))).alias("p90_delay"),
    )


def departure_delay_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw flight files to how late flights leave per carrier and origin, written to a new folder."""
    return write_table(departure_delays_of(_lines(spark, data_dir)), out_dir or work_dir(spark, "departure-delays"))


# ---------------------------------------------------------------- reference SQL

SCAN_FLIGHTS_SQL = """
SELECT file_name, line_no, f[9] AS carrier, f[17] AS origin, f[18] AS dest
FROM (SELECT file_name, line_no, string_split(line, ',') AS f FROM flight_lines)
WHERE len(f) >= 18
"""

FILTER_VALID_FLIGHTS_SQL = f"""
SELECT * FROM ({SCAN_FLIGHTS_SQL})
WHERE NOT (dest IN ('NA', 'Dest', ' ') OR origin = ' ' OR carrier IN ('NA', ' '))
"""

ROUTE_COUNTS_SQL = f"""
SELECT carrier, origin, dest, count(*)::BIGINT AS n
FROM ({FILTER_VALID_FLIGHTS_SQL})
GROUP BY carrier, origin, dest
"""

MOST_FREQUENT_DEST_SQL = f"""
SELECT carrier, origin, dest, n FROM (
  SELECT *, row_number() OVER (PARTITION BY carrier, origin ORDER BY n DESC, dest) AS r
  FROM ({ROUTE_COUNTS_SQL}))
WHERE r = 1
"""

SORT_WITHIN_GROUPS_SQL = f"""
SELECT carrier, origin, dest, n,
       row_number() OVER (PARTITION BY carrier, origin ORDER BY dest)::INTEGER AS pos
FROM ({ROUTE_COUNTS_SQL})
ORDER BY carrier, origin, dest
"""

DEPARTURE_DELAYS_SQL = r"""
SELECT carrier, origin, count(*)::BIGINT AS flights, count(delay)::BIGINT AS departed,
       avg(delay) AS mean_delay, quantile_disc(delay, 0.9) AS p90_delay
FROM (SELECT f[9] AS carrier, f[17] AS origin, f[18] AS dest,
             CASE WHEN regexp_matches(f[16], '^[+-]?[0-9]+$') THEN TRY_CAST(f[16] AS BIGINT) END AS delay
      FROM (SELECT string_split(line, ',') AS f FROM flight_lines) WHERE len(f) >= 18)
WHERE NOT (dest IN ('NA', 'Dest', ' ') OR origin = ' ' OR carrier IN ('NA', ' '))
GROUP BY carrier, origin
"""

BUSIEST_ROUTES_SQL = f"""
SELECT row_number() OVER (ORDER BY n DESC, carrier, origin, dest)::INTEGER AS pos, carrier, origin, dest, n
FROM ({ROUTE_COUNTS_SQL})
ORDER BY pos LIMIT 20
"""

SINK_KEY_VALUE_TEXT_SQL = f"""
SELECT carrier || ' ' || origin || chr(9) || dest || ' ' || CAST(n AS VARCHAR) AS value
FROM ({MOST_FREQUENT_DEST_SQL})
"""

FLIGHT_FILES_INGEST_SQL = """
SELECT DISTINCT file_name, line_no,
       CASE WHEN regexp_matches(f[1], '^[0-9]+$') THEN TRY_CAST(f[1] AS INTEGER) END AS year,
       CASE WHEN regexp_matches(f[2], '^[0-9]+$') THEN TRY_CAST(f[2] AS INTEGER) END AS month,
       f[9] AS carrier, f[17] AS origin, f[18] AS dest
FROM (SELECT file_name, line_no, string_split(line, ',') AS f FROM flight_lines)
WHERE len(f) >= 18
  AND NOT (f[18] IN ('NA', 'Dest', ' ') OR f[17] = ' ' OR f[9] IN ('NA', ' '))
"""

CARRIER_MONTHLY_FLIGHTS_SQL = """
SELECT CASE WHEN regexp_matches(f[1], '^[0-9]+$') THEN TRY_CAST(f[1] AS INTEGER) END AS year,
       CASE WHEN regexp_matches(f[2], '^[0-9]+$') THEN TRY_CAST(f[2] AS INTEGER) END AS month,
       f[9] AS carrier, count(*)::BIGINT AS n
FROM (SELECT string_split(line, ',') AS f FROM flight_lines)
WHERE len(f) >= 18
  AND NOT (f[18] IN ('NA', 'Dest', ' ') OR f[17] = ' ' OR f[9] IN ('NA', ' '))
GROUP BY ALL
"""

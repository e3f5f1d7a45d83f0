"""Access log: the three latest requests of every client address, and its visits."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.grouping import number_rows, top_k_per_group
from quarry.operators.visits import page_steps, visits
from quarry.session import materialize, path_exists, work_dir
from quarry.sources import access_log as src
from quarry.sources.sinks import write_lines, write_table
from quarry.sources.tables import read_table

LATEST_K = 3
LATEST_COLUMNS = ("ip", "pos", "ts", "ts_text")


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "access_lines")


def latest_of(requests: DataFrame, k: int = LATEST_K) -> DataFrame:
    """The ``k`` latest requests per address, newest instant first, then time text ascending.

    Identical requests each take a place. The per-address limit is applied on
    every map task before the shuffle, so a crawler address with millions of
    lines sends only ``k`` rows per task. Rows whose time could not be read
    (``ts`` NULL) may be passed in: they sort after every readable row and are
    dropped after numbering, so each line is parsed once.
    """
    top = top_k_per_group(requests, ["ip"], [F.desc_nulls_last("ts"), "ts_text"], k)
    return top.where(F.col("ts").isNotNull()).select("ip", F.col("pos").cast("int"), "ts", "ts_text")


def visit_line(latest: DataFrame) -> DataFrame:
    """``ip<TAB>[ts_text]`` for each latest request, with its ordering keys."""
    return latest.select("ip", "pos", F.concat("ip", F.lit("\t["), "ts_text", F.lit("]")).alias("value"))


def scan_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable access-log lines as (file_name, line_no, ip, ts, ts_text)."""
    return src.scan_access_log(_lines(spark, data_dir))


def access_log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Access-log lines whose bracketed time cannot be read, with their position."""
    return src.access_log_rejects(_lines(spark, data_dir))


def latest_accesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three latest requests per client address."""
    return latest_of(src.parse_access_lines(_lines(spark, data_dir)).select("ip", "ts", "ts_text"))


def access_latest_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest requests as ``ip<TAB>[time]`` lines in address order; return them numbered."""
    numbered = number_rows(visit_line(latest_accesses(spark, data_dir)), ["ip", "pos"], "seq")
    write_lines(numbered.select("value"), work_dir(spark, "latest-accesses-text"))
    return numbered.select("seq", "value")


@dataclass
class LatestVisitsOutput:
    """What :func:`latest_visits_job` produced."""

    rows: DataFrame
    output_path: str
    rejects_path: str


def latest_visits_job(lines: DataFrame, output_path: str, rejects_path: str, k: int = LATEST_K) -> LatestVisitsOutput:
    """Raw access-log lines -> the ``k`` latest requests per address, written as sorted text.

    Unreadable lines are written aside with their file and line number. The
    output is sorted by address as text, then position, into a new folder.
    """
    spark = lines.sparkSession
    if path_exists(spark, output_path):
        raise FileExistsError(output_path)
    parsed = src.parse_access_lines(lines)
    parsed.where(~F.col("ok")).select("file_name", "line_no", "line").write.mode("errorifexists").parquet(
        rejects_path
    )
    latest = materialize(latest_of(parsed.select("ip", "ts", "ts_text"), k))
    write_lines(visit_line(latest).orderBy("ip", "pos").select("value"), output_path)
    return LatestVisitsOutput(latest, output_path, rejects_path)


def access_latest_visits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw access-log files to the three latest requests of every address, written as text."""
    base = work_dir(spark, "latest-visits")
    return latest_visits_job(_lines(spark, data_dir), f"{base}/visits", f"{base}/rejects").rows


def access_visits_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw access-log files to visits, runs of requests without a pause of over 30 minutes, in a new folder."""
    return write_table(visits(scan_access_log(spark, data_dir)), out_dir or work_dir(spark, "visits"))


def page_steps_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw access-log files to the steps from each page to the next one requested, written to a new folder."""
    return write_table(page_steps(src.scan_pages(_lines(spark, data_dir))), out_dir or work_dir(spark, "page-steps"))


# ---------------------------------------------------------------- reference SQL

_PARSED_SQL = r"""
SELECT file_name, line_no, line, split_part(line, ' ', 1) AS ip, ts_text,
       CASE WHEN regexp_matches(ts_text,
              '^[0-9]{2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}$')
            THEN timezone('UTC', try_strptime(ts_text, '%d/%b/%Y:%H:%M:%S %z')) END AS ts
FROM (SELECT *, regexp_extract(line, '\[([^\]]*)\]', 1) AS ts_text FROM access_lines)
"""

SCAN_ACCESS_LOG_SQL = f"SELECT file_name, line_no, ip, ts, ts_text FROM ({_PARSED_SQL}) WHERE ts IS NOT NULL"

ACCESS_LOG_REJECTS_SQL = f"SELECT file_name, line_no, line FROM ({_PARSED_SQL}) WHERE ts IS NULL"

LATEST_ACCESSES_SQL = f"""
SELECT ip, pos, ts, ts_text FROM (
  SELECT ip, ts, ts_text,
         row_number() OVER (PARTITION BY ip ORDER BY ts DESC, ts_text)::INTEGER AS pos
  FROM ({SCAN_ACCESS_LOG_SQL}))
WHERE pos <= 3
"""

ACCESS_VISITS_SQL = f"""
SELECT ip, min(ts) AS visit_start, max(ts) AS visit_end, count(*)::BIGINT AS requests FROM (
  SELECT ip, ts, sum(starts) OVER (PARTITION BY ip ORDER BY ts) AS visit FROM (
    SELECT ip, ts, CASE WHEN ts - lag(ts) OVER (PARTITION BY ip ORDER BY ts) > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS starts
    FROM ({SCAN_ACCESS_LOG_SQL})))
GROUP BY ip, visit
"""

# (?s) lets a line hold any character; what follows the time is the request, the status and the bytes sent.
HOURLY_TRAFFIC_SQL = rf"""
SELECT date_trunc('hour', ts) AS hour, count(*)::BIGINT AS requests,
       count(*) FILTER (WHERE o.status LIKE '5%')::BIGINT AS server_errors,
       coalesce(sum(TRY_CAST(o.bytes AS BIGINT)), 0)::BIGINT AS bytes
FROM (SELECT ts, regexp_extract(line, '(?s)^[^\[]*\[[^\]]*\] "[^"]*" ([0-9]{{3}}) ([0-9]+|-)(?: .*)?\z', ['status', 'bytes']) AS o
      FROM ({_PARSED_SQL}) WHERE ts IS NOT NULL)
WHERE o.status <> '' GROUP BY 1
"""

ACCESS_LATEST_TEXT_SQL = f"""
SELECT row_number() OVER (ORDER BY ip, pos)::BIGINT AS seq, ip || chr(9) || '[' || ts_text || ']' AS value
FROM ({LATEST_ACCESSES_SQL})
"""

PAGE_STEPS_SQL = rf"""
WITH pages AS (
  SELECT ip, ts, file_name, line_no, split_part(address, '?', 1) AS page
  FROM (SELECT *, regexp_extract(line, '(?s)^[^\[]*\[[^\]]*\] "[^ "]+ ([^ "]+) [^ "]+"', 1) AS address FROM ({_PARSED_SQL}))
  WHERE ts IS NOT NULL AND address <> ''),
steps AS (
  SELECT page, lead(page) OVER w AS next_page, lead(ts) OVER w - ts AS pause
  FROM pages WINDOW w AS (PARTITION BY ip ORDER BY ts, file_name, line_no))
SELECT page, next_page, count(*)::BIGINT AS steps, count(*) / sum(count(*)) OVER (PARTITION BY page) AS share
FROM steps WHERE pause <= INTERVAL 30 MINUTE GROUP BY page, next_page
"""

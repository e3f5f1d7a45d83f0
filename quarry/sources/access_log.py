"""Web server access-log lines (Common Log Format): address and request time.

The client address is the text before the first space. The request time is the
text between the first ``[`` and the following ``]``; it must read
``dd/MMM/yyyy:HH:mm:ss +hhmm`` with an English month abbreviation and a real
calendar date. The offset is kept as written in ``ts_text``; ``ts`` is the
instant it denotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Month abbreviations accepted in access-log times, in calendar order.
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

TIME_TEXT_PATTERN = (
    r"^[0-9]{2}/(" + "|".join(MONTHS) + r")/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}$"
)
TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"


def _time_text(line: Column) -> Column:
    return F.regexp_extract(line, r"\[([^\]]*)\]", 1)


def _instant(ts_text: Column) -> Column:
    # The strict pattern check comes first: the parser alone accepts any letter case.
    return F.when(ts_text.rlike(TIME_TEXT_PATTERN), F.try_to_timestamp(ts_text, F.lit(TIME_FORMAT)))


def parse_access_lines(lines: DataFrame) -> DataFrame:
    """Every line with its parse: ``file_name, line_no, line, ip, ts, ts_text, ok``."""
    ts_text = _time_text(F.col("line"))
    return lines.select(
        "file_name",
        "line_no",
        "line",
        F.substring_index(F.col("line"), " ", 1).alias("ip"),
        _instant(ts_text).alias("ts"),
        ts_text.alias("ts_text"),
    ).withColumn("ok", F.col("ts").isNotNull())


def scan_access_log(lines: DataFrame) -> DataFrame:
    """``(file_name, line_no, line)`` -> ``(file_name, line_no, ip, ts, ts_text)`` for readable lines."""
    return parse_access_lines(lines).where("ok").select("file_name", "line_no", "ip", "ts", "ts_text")


# What follows the bracketed time: the quoted request, the status and the bytes sent.
OUTCOME_PATTERN = r'(?s)^[^\[]*\[[^\]]*\] "[^"]*" ([0-9]{3}) ([0-9]+|-)(?: .*)?\z'


def scan_outcomes(lines: DataFrame) -> DataFrame:
    """``(ts, status, bytes)`` of each line that states its request, status and bytes sent; ``-`` is 0 bytes."""
    status, sent = (F.regexp_extract("line", OUTCOME_PATTERN, group) for group in (1, 2))
    rows = parse_access_lines(lines).select("ts", status.alias("status"), sent.try_cast("bigint").alias("bytes"))
    return rows.where("ts is not null and status != ''").select("ts", "status", F.coalesce("bytes", F.lit(0)).alias("bytes"))


# After the bracketed time, a quoted request of three parts: method, address and protocol.
REQUEST_PATTERN = r'(?s)^[^\[]*\[[^\]]*\] "[^ "]+ ([^ "]+) [^ "]+"'


def scan_pages(lines: DataFrame) -> DataFrame:
    """``(file_name, line_no, ip, ts, page)`` of each line that states its request; ``page`` is without its query."""
    rows = parse_access_lines(lines).withColumn("address", F.regexp_extract("line", REQUEST_PATTERN, 1))
    return rows.where("ok and address != ''").select("file_name", "line_no", "ip", "ts", F.substring_index("address", "?", 1).alias("page"))


def access_log_rejects(lines: DataFrame) -> DataFrame:
    """The lines :func:`scan_access_log` cannot read, unchanged, with their position."""
    return parse_access_lines(lines).where(~F.col("ok")).select("file_name", "line_no", "line")

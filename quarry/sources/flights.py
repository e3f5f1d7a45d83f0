"""On-time flight CSV lines: field extraction and the validity rule.

Lines are split at every comma with no quoting. Only fields 8 (carrier),
15 (departure delay), 16 (origin) and 17 (destination) are used, so the split is capped at 19
pieces: the long tail of a line is never broken into fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 0-based positions of the fields the jobs use, and the minimum field count.
CARRIER_FIELD = 8
DELAY_FIELD = 15
ORIGIN_FIELD = 16
DEST_FIELD = 17
MIN_FIELDS = 18

# Missing-value markers of the export. A row is invalid when dest is one of
# DEST_MARKERS, origin one of ORIGIN_MARKERS or carrier one of CARRIER_MARKERS.
# 'Dest' is the header's own field name, so header lines fall out by this rule.
# Origin 'NA' is deliberately not a marker: such rows are kept.
DEST_MARKERS = ("NA", "Dest", " ")
ORIGIN_MARKERS = (" ",)
CARRIER_MARKERS = ("NA", " ")


def _fields(line: Column) -> Column:
    return F.split(line, ",", MIN_FIELDS + 1)


def has_min_fields(line: Column) -> Column:
    """True when the line has at least 18 comma-separated fields."""
    return F.size(_fields(line)) >= MIN_FIELDS


def scan_flights(lines: DataFrame) -> DataFrame:
    """``(file_name, line_no, line)`` -> ``(file_name, line_no, carrier, origin, dest)``.

    Lines with fewer than 18 fields give no row; header and marker rows are kept
    for :func:`filter_valid_flights`. Values are exactly as written.
    """
    f = _fields(F.col("line"))
    return lines.where(has_min_fields(F.col("line"))).select(
        "file_name",
        "line_no",
        F.get(f, CARRIER_FIELD).alias("carrier"),
        F.get(f, ORIGIN_FIELD).alias("origin"),
        F.get(f, DEST_FIELD).alias("dest"),
    )


def scan_departures(lines: DataFrame) -> DataFrame:
    """``(carrier, origin, dest, delay)`` per line with enough fields.

    ``delay`` is in minutes, negative when early, and NULL unless written as a whole number.
    """
    f = _fields(F.col("line"))
    delay = F.get(f, DELAY_FIELD)
    return lines.where(has_min_fields(F.col("line"))).select(
        F.get(f, CARRIER_FIELD).alias("carrier"),
        F.get(f, ORIGIN_FIELD).alias("origin"),
        F.get(f, DEST_FIELD).alias("dest"),
        F.when(delay.rlike(r"^[+-]?[0-9]+\z"), delay.try_cast("bigint")).alias("delay"),
    )


def is_valid_flight(carrier: Column, origin: Column, dest: Column) -> Column:
    """The validity rule: exact, case-sensitive comparison with the markers."""
    return ~(dest.isin(*DEST_MARKERS) | origin.isin(*ORIGIN_MARKERS) | carrier.isin(*CARRIER_MARKERS))


def filter_valid_flights(flights: DataFrame) -> DataFrame:
    """Drop header rows and rows carrying missing-value markers."""
    return flights.where(is_valid_flight(F.col("carrier"), F.col("origin"), F.col("dest")))


def typed_flight_rows(lines: DataFrame) -> DataFrame:
    """Lines with a validation outcome: every line once, valid or with a reject reason.

    Columns: ``file_name, line_no, year, month, carrier, origin, dest, line, reason``.
    ``reason`` is NULL for valid rows, else ``short_line``, ``header`` or
    ``missing_value``. ``year`` and ``month`` come from fields 0 and 1 when they
    are whole numbers.
    """
    f = _fields(F.col("line"))
    carrier, origin, dest = F.get(f, CARRIER_FIELD), F.get(f, ORIGIN_FIELD), F.get(f, DEST_FIELD)

    def small_int(c: Column) -> Column:
        return F.when(c.rlike(r"^[0-9]+$"), c.try_cast("int"))

    reason = (
        F.when(F.size(f) < MIN_FIELDS, F.lit("short_line"))
        .when(dest == F.lit("Dest"), F.lit("header"))
        .when(~is_valid_flight(carrier, origin, dest), F.lit("missing_value"))
    )
    return lines.select(
        "file_name",
        "line_no",
        small_int(F.get(f, 0)).alias("year"),
        small_int(F.get(f, 1)).alias("month"),
        carrier.alias("carrier"),
        origin.alias("origin"),
        dest.alias("dest"),
        "line",
        reason.alias("reason"),
    )

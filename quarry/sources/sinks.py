"""Text outputs: key-value lines and the three row styles.

Every writer refuses a target that already exists, writes plain unescaped
text, and leaves the row order of its input: sort first for ordered output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import list_dir, path_exists, write_marker

# Row styles: 'space' writes ``a b``, 'tuple' writes ``(a,b)``, 'row' writes ``[a,b]``.
STYLES = ("space", "tuple", "row")


def as_text(col: Column) -> Column:
    """A value as plain text: numbers keep their shortest form, without an exponent."""
    text = col.cast("string")
    sign, first, rest, power = (F.regexp_extract(text, r"^(-?)(\d)\.(\d+)E(-?\d+)$", n) for n in (1, 2, 3, 4))
    shift, digits = power.cast("int"), F.concat(first, F.regexp_replace(rest, "0+$", ""))
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -shift - 1), digits)
    whole = F.rpad(F.substring(digits, F.lit(1), shift + 1), shift + 1, F.lit("0"))
    fraction = F.substring(digits, shift + 2, F.length(digits))
    large = F.concat(sign, whole, F.lit("."), F.when(fraction == "", "0").otherwise(fraction))
    return F.when(power == "", text).when(shift < 0, small).otherwise(large)


def _array_text(col: Column) -> Column:
    return F.concat(F.lit("["), F.array_join(col.cast("array<string>"), ","), F.lit("]"))


def styled_line(cols: Sequence[Column | str], style: str, array_cols: Sequence[str] = ()) -> Column:
    """One text line from ``cols`` in the given row style."""
    def part(c: Column | str) -> Column:
        if isinstance(c, str):
            return _array_text(F.col(c)) if c in array_cols else as_text(F.col(c))
        return as_text(c)

    parts = [part(c) for c in cols]
    if style == "space":
        return F.concat_ws(" ", *parts)
    if style == "tuple":
        return F.concat(F.lit("("), F.concat_ws(",", *parts), F.lit(")"))
    if style == "row":
        return F.concat(F.lit("["), F.concat_ws(",", *parts), F.lit("]"))
    raise ValueError(f"unknown style {style!r}; expected one of {STYLES}")


def key_value_line(keys: Sequence[str], values: Sequence[str]) -> Column:
    """``key1 key2<TAB>value1 value2``: keys and values each joined by one space."""
    return F.concat(
        F.concat_ws(" ", *[as_text(F.col(k)) for k in keys]),
        F.lit("\t"),
        F.concat_ws(" ", *[as_text(F.col(v)) for v in values]),
    )


def write_lines(lines: DataFrame, path: str) -> None:
    """Write a one-column DataFrame of text as text files; fails if ``path`` exists."""
    lines.write.mode("errorifexists").text(path)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write rows as Parquet to a new folder and return them as stored; fails if ``path`` exists."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_lines_once(lines: DataFrame, path: str, state_dir: str, name: str) -> DataFrame:
    """Write one of several outputs of a job that may be stopped and called again; returns the stored lines.

    The job's ``state_dir`` notes that the output was begun. Called again with the
    same folder, an output that is complete is left as it is, and one that a stop
    cut off is written. A target that this job did not begin is refused.
    """
    spark = lines.sparkSession
    begun = f"{state_dir}/outputs/{name}"
    if not path_exists(spark, begun):
        if path_exists(spark, path):
            raise FileExistsError(path)
        write_marker(spark, begun)
    if not path_exists(spark, f"{path}/_SUCCESS"):
        if any(not entry.startswith(("_", ".")) for entry in list_dir(spark, path)):
            raise FileExistsError(f"{path} was cut off while its files were put in place; give another output folder")
        lines.write.mode("append").text(path)
    return read_lines(spark, path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of text back as ``(value)`` rows."""
    return spark.read.text(path)


def write_key_value_text(df: DataFrame, keys: Sequence[str], values: Sequence[str], path: str) -> DataFrame:
    """Write ``key<TAB>value`` lines to a new folder and return the lines that were written."""
    lines = df.select(key_value_line(keys, values).alias("value"))
    write_lines(lines, path)
    return read_lines(df.sparkSession, path)


def row_lines(df: DataFrame, cols: Sequence[str], style: str, array_cols: Sequence[str] = ()) -> DataFrame:
    """Rows as one text ``value`` each, in a row style."""
    return df.select(styled_line(cols, style, array_cols).alias("value"))


def write_row_text(
    df: DataFrame, cols: Sequence[str], style: str, path: str, array_cols: Sequence[str] = ()
) -> DataFrame:
    """Write rows in a row style to a new folder and return the lines that were written."""
    write_lines(row_lines(df, cols, style, array_cols), path)
    return read_lines(df.sparkSession, path)

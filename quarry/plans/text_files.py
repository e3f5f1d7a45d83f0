"""Raw text files loaded into tables: typed rows of numbers, and lines with their places."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import path_exists
from quarry.sources.delimited import LAYOUTS, typed_fields
from quarry.sources.sinks import write_table
from quarry.sources.text_lines import number_text_lines


def load_text_tables(sources: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Load lines of text into one typed table per source and report the counts.

    ``sources`` maps ``links``, ``plays``, ``aliases`` or ``ratings`` to rows
    with a ``line``. The typed rows go to ``out_dir/<source>`` and unreadable
    lines, unchanged, to ``out_dir/rejected/source=<source>``. ``out_dir`` must not
    exist. Returns ``(source, lines, loaded, rejected)``; a source without
    lines has a row of zeros.
    """
    counts = []
    for source, lines in sources.items():
        if not counts and path_exists(lines.sparkSession, out_dir):
            raise FileExistsError(out_dir)
        layout = LAYOUTS[source]
        rows = typed_fields(lines, layout)
        loaded = write_table(rows.where("ok").select(*layout.names), f"{out_dir}/{source}")
        rejected = write_table(rows.where(~F.col("ok")).select("line"), f"{out_dir}/rejected/source={source}")
        read = loaded.select(F.lit(1).alias("is_loaded")).unionAll(rejected.select(F.lit(0)))
        total = F.coalesce(F.sum("is_loaded"), F.lit(0)).cast("long")
        counts.append(
            read.agg(F.count(F.lit(1)).alias("lines"), total.alias("loaded")).select(
                F.lit(source).alias("source"), "lines", "loaded", (F.col("lines") - F.col("loaded")).alias("rejected")
            )
        )
    return reduce(DataFrame.unionByName, counts)


def number_text_files(spark: SparkSession, folders: dict[str, str], out_dir: str, name_col: str | None = None) -> DataFrame:
    """Write the lines of each source's text files with file name and line number, as later jobs need them.

    ``folders`` maps sources to folders of text files. The numbered lines go to
    ``out_dir/<source>``; ``out_dir`` must not exist. Returns all of them as
    ``(source, file_name, line_no, line)``. ``name_col`` is as for
    :func:`quarry.sources.text_lines.number_text_lines`.
    """
    if path_exists(spark, out_dir):
        raise FileExistsError(out_dir)
    tables = [
        write_table(number_text_lines(spark, folder, name_col), f"{out_dir}/{source}").select(F.lit(source).alias("source"), "*")
        for source, folder in folders.items()
    ]
    return reduce(DataFrame.unionByName, tables)

"""Raw text lines with their file and 1-based line number.

Spark's text source splits large files into several input splits and does not
number lines.  :func:`placed_lines` reads each line with a *place*, which orders
the lines of a file and costs nothing.  Only where a number is wanted, as for
malformed lines, :func:`number_lines` works it out: a small table with one row
per split (its line count and first row) gives the number of lines before each
split.  No file, and no table, ever meets in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def placed_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read text files as ``(path, place, line)``, in a single pass and without a shuffle.

    Lines end at ``\\n`` only, so a carriage return before it stays part of the
    line, as the line grammars expect.
    """
    paths = [path] if isinstance(path, str) else list(path)
    place = F.struct(F.col("_metadata.file_block_start").alias("split_start"), F.monotonically_increasing_id().alias("row_id"))
    return spark.read.option("lineSep", "\n").text(paths).select(F.col("_metadata.file_path").alias("path"), place.alias("place"), F.col("value").alias("line"))


def number_lines(some: DataFrame, placed: DataFrame) -> DataFrame:
    """Put the 1-based ``line_no`` in the place of ``place`` in ``some`` of the lines that ``placed`` holds.

    Only ``some`` are shuffled; all lines are counted once more, split by split.
    """
    splits = placed.groupBy("path", F.col("place.split_start").alias("split_start")).agg(
        F.count(F.lit(1)).alias("split_lines"), F.min("place.row_id").alias("first_row")
    )
    earlier = Window.partitionBy("path").orderBy("split_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select(
        F.col("path").alias("_path"), "split_start",
        (F.coalesce(F.sum("split_lines").over(earlier), F.lit(0)) - F.col("first_row") + 1).alias("_shift"),
    )
    numbered = some.join(splits, (F.col("path") == F.col("_path")) & (F.col("place.split_start") == F.col("split_start")))
    line_no = (F.col("place.row_id") + F.col("_shift")).alias("line_no")
    return numbered.select(*[line_no if c == "place" else F.col(c) for c in some.columns])


def read_text_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read text files as ``(path, line_no, line)``, every line with its number."""
    placed = placed_lines(spark, path)
    return number_lines(placed, placed)

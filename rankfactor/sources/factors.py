"""Saved factor models: ``(ID,V1,...,VK)`` lines under ``<prefix>W`` and ``<prefix>H``.

W holds user vectors (positive ids), H item vectors (negative ids).  Ids are
parsed as exact 64-bit integers, never through a double, so ids above 2^53
survive a save and reload.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfactor.functions.text import factor_line_pattern, stripped, to_long
from rankfactor.functions.vectors import all_finite
from rankfactor.sources.links import first_malformed
from rankfactor.sources.text_files import number_lines, placed_lines


def parse_factor_lines(lines: DataFrame, k: int = 20) -> DataFrame:
    """Add ``id``, ``features`` (null when malformed) and ``well_formed``."""
    pattern = factor_line_pattern(k)
    t = lines.select("*", stripped("line").alias("_text"))
    values = F.transform(
        F.slice(F.split(F.regexp_extract("_text", pattern, 2), ","), 2, k),
        lambda x: x.try_cast("double"),
    )
    t = t.select(
        *lines.columns,
        to_long(F.regexp_extract("_text", pattern, 1)).alias("id"),
        F.when(F.col("_text").rlike(pattern), values).alias("features"),
    )
    ok = F.col("id").isNotNull() & F.col("features").isNotNull() & F.coalesce(all_finite("features"), F.lit(False))
    return t.select(
        *lines.columns,
        F.col("id"),
        F.when(ok, F.col("features")).alias("features"),
        ok.alias("well_formed"),
    )


def malformed_factor_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter(~F.col("well_formed")).select("path", "line_no", "line")


def factor_model(user_lines: DataFrame, item_lines: DataFrame, k: int = 20) -> DataFrame:
    """One ``(id, side, features)`` row per id over the well-formed W and H lines.

    Identical lines written twice collapse to one row.  If an id has several
    different well-formed lines, the one with the greatest ``(path, line_no)``
    wins.  The choice is a ``max_by`` aggregate, so it combines on the map
    side and needs no window over the id.
    """
    def side(lines: DataFrame, name: str) -> DataFrame:
        parsed = parse_factor_lines(lines.select("path", "line_no", "line"), k)
        return parsed.filter("well_formed").select(
            "id", F.lit(name).alias("side"), "features", "path", "line_no"
        )

    both = side(user_lines, "W").unionByName(side(item_lines, "H"))
    best = both.groupBy("id").agg(
        F.max_by(F.struct("side", "features"), F.struct("path", "line_no")).alias("v")
    )
    return best.select("id", F.col("v.side").alias("side"), F.col("v.features").alias("features"))


def read_factors(spark: SparkSession, prefix: str, k: int = 20, strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """Load ``<prefix>W`` and ``<prefix>H`` into ``(model, malformed)``; the model needs no line numbers."""
    sides = [placed_lines(spark, prefix + side) for side in ("W", "H")]
    found = [number_lines(parse_factor_lines(lines, k).filter(~F.col("well_formed")).select("path", "place", "line"), lines) for lines in sides]
    bad = found[0].unionByName(found[1])
    if strict:
        first_malformed(bad)
    return factor_model(*[lines.withColumnRenamed("place", "line_no") for lines in sides], k), bad

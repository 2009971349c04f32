"""Evaluation queries over a data folder: what a factor model must beat, and how good its lists are."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfactor.operators import scoring as S
from rankfactor.operators.offsets import fit_offsets, offset_residuals
from rankfactor.operators.rating_log import split_label
from rankfactor.plans.factor_model import read_factor_lines
from rankfactor.session import scratch_path
from rankfactor.sources.tables import ratings_split, table


def rating_offsets(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Lasting offsets of users (side ``W``) and items (side ``H``) from the mean training rating.

    Writes the error of mean plus offsets on the test ratings, one row with ``n`` and
    ``rmse``, to ``test_error`` under ``output`` (or scratch).
    """
    fitted = fit_offsets(ratings_split(spark, folder, "train"))
    residual = offset_residuals(ratings_split(spark, folder, "test"), fitted).select("residual")
    error = residual.agg(F.count("residual").alias("n"), F.sqrt(F.mean(F.col("residual") * F.col("residual"))).alias("rmse"))
    error.write.mode("errorifexists").parquet((output or scratch_path(spark, "rating_offsets")) + "/test_error")
    sides = [t.df.select(F.lit(side).alias("side"), "id", F.col("cells").cast("long").alias("cells"), "offset") for side, t in (("W", fitted.users), ("H", fitted.items))]
    return sides[0].unionByName(sides[1])


def evaluate_top_item_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Precision, recall and gain of the saved model's ten best items for each user, against the test ratings."""
    log = table(spark, folder, "ratings").select("src", "dst", F.coalesce(split_label() == "test", F.lit(False)).alias("held"))
    return S.top_list_quality(read_factor_lines(spark, folder), log.filter(~F.col("held")), log.filter("held"))

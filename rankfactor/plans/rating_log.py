"""Rating-log queries over a data folder (table ``ratings``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfactor.operators import co_rating
from rankfactor.operators import rating_log as L
from rankfactor.plans.jobs import write_deduplicated_log
from rankfactor.plans.ratings_table import merge_rating_files
from rankfactor.session import scratch_path, store
from rankfactor.sources import prediction_lines, read_ratings
from rankfactor.sources.tables import table

LOG_COLUMNS = ("src", "dst", "weight", "rated_at", "received_at", "dataset")


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "ratings").select(*LOG_COLUMNS)


def current_ratings(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Merge the rating log into the current-ratings table at ``output``: the latest rating per user and item.

    Without ``output`` the table is a new one in the scratch folder.  Log files
    merged before change nothing.
    """
    return merge_rating_files(spark, output or scratch_path(spark, "current_ratings"), _log(spark, folder))


def dedupe_rating_deliveries(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the log without duplicate deliveries to ``output`` (or scratch): distinct rows with their number of copies."""
    output = output or scratch_path(spark, "distinct_ratings")
    write_deduplicated_log(_log(spark, folder), output)
    return spark.read.parquet(output)


def split_ratings_by_time(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Training, validation and test files from the log, with each user's latest ratings held back.

    Writes ``src dst weight`` lines under ``ratings/train``, ``ratings/validation`` and
    ``ratings/test`` of ``output`` (or scratch) and returns them as the rating reader reads them.
    """
    output = output or scratch_path(spark, "rating_files")
    parts = store(L.hold_back_latest(L.current_ratings(_log(spark, folder))), "split_ratings")
    paths = [f"{output}/ratings/{split}" for split in ("train", "validation", "test")]
    for path in paths:
        rows = parts.df.filter(F.col("split") == path.rsplit("/", 1)[1])
        prediction_lines(rows.withColumnRenamed("weight", "prediction")).write.mode("errorifexists").text(path)
    parts.drop()
    return read_ratings(spark, paths)[0].select("src", "dst", "weight", "split")


def rating_matrix_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, missing weights, cells, users, items and density per split."""
    return L.matrix_summary(_log(spark, folder))


def item_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per item: ratings, distinct raters, mean weight, first and last rating time."""
    return L.item_stats(_log(spark, folder))


def user_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: ratings, distinct items, mean weight, training rows."""
    return L.user_stats(_log(spark, folder))


def late_rating_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per arrival day: rows, undated rows, rows over a day late, largest delay."""
    return L.late_report(_log(spark, folder))


def approx_item_raters(spark: SparkSession, folder: str) -> DataFrame:
    """Per item: estimated number of distinct raters."""
    return L.approx_raters(_log(spark, folder))


def co_rated_items(spark: SparkSession, folder: str) -> DataFrame:
    """For each item the ten others that most share its raters: people who rated this also rated those."""
    return co_rating.co_rated_items(_log(spark, folder))

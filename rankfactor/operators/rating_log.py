"""Maintenance and profiling of a rating log.

A rating log has one row per delivered rating event: ``src`` (user),
``dst`` (item), ``weight``, ``rated_at`` (event time), ``received_at``
(arrival time) and ``dataset`` (split label).  Logs are dirty: rows are
delivered twice, pairs are re-rated, labels vary in case and surrounding
white space, and rows arrive late.  Every operator here is a grouped
aggregation whose partial results combine on the map side, so a hot item or
user never lands in one task whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankfactor.functions.text import trimmed_lower

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_SECOND = 1_000_000


def split_label(col: str = "dataset") -> Column:
    """The split of a row: its label trimmed and lower-cased."""
    return trimmed_lower(col)


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(MICROS_PER_DAY)).cast("int"))


def _winner_key() -> Column:
    """Sort key whose *minimum* is the winning version of a pair.

    Latest ``rated_at`` wins (null is older than any time), then latest
    ``received_at``, then highest ``weight`` (null lowest), then the
    smallest normalized label; the remaining fields carry the row's values.
    """
    never = F.lit(2 ** 62)
    return F.struct(
        F.coalesce(-F.unix_micros("rated_at"), never).alias("k1"),
        (-F.unix_micros("received_at")).alias("k2"),
        F.coalesce(-F.col("weight"), F.lit(float("inf"))).alias("k3"),
        split_label().alias("dataset"),
        F.col("weight").alias("weight"),
        F.col("rated_at").alias("rated_at"),
        F.col("received_at").alias("received_at"),
    )


def current_ratings(log: DataFrame) -> DataFrame:
    """One row per ``(src, dst)``: the latest version and the number of versions.

    Re-applying rows already counted is the caller's concern (see
    :func:`merge_current_ratings`); the winner itself does not depend on
    order or batching.
    """
    g = log.groupBy("src", "dst").agg(F.min(_winner_key()).alias("_w"), F.count(F.lit(1)).alias("versions"))
    return g.select(
        "src", "dst", F.col("_w.weight").alias("weight"), F.col("_w.rated_at").alias("rated_at"),
        F.col("_w.received_at").alias("received_at"), F.col("_w.dataset").alias("dataset"), "versions",
    )


def merge_current_ratings(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` (log rows) into a current-ratings table.

    New pairs are inserted; an existing pair is replaced only by a later
    version; ``versions`` adds up.  ``current`` has the columns produced by
    :func:`current_ratings`.
    """
    fresh = current_ratings(updates)
    both = current.unionByName(fresh)
    g = both.groupBy("src", "dst").agg(F.min(_winner_key()).alias("_w"), F.sum("versions").alias("versions"))
    return g.select(
        "src", "dst", F.col("_w.weight").alias("weight"), F.col("_w.rated_at").alias("rated_at"),
        F.col("_w.received_at").alias("received_at"), F.col("_w.dataset").alias("dataset"),
        F.col("versions").cast("bigint").alias("versions"),
    )


def hold_back_latest(current: DataFrame) -> DataFrame:
    """Split ``current`` ratings by time: ``(src, dst, weight, split)``.

    A user's latest rating is for the test, the one before for validation and the
    rest for training; users with fewer than three ratings only train.  Equal times
    go by ``received_at``, then by the larger ``dst``.  Ratings without a finite weight
    are left out.  Each task passes on at most three rows of a user, so a user may
    have any number of ratings.
    """
    usable = current.filter(F.col("weight").isNotNull() & ~F.isnan("weight") & (F.abs("weight") < float("inf")))
    latest_first = Window.partitionBy("src").orderBy(F.col("rated_at").desc_nulls_last(), F.col("received_at").desc_nulls_last(), F.col("dst").desc())
    latest = usable.select("src", "dst", F.row_number().over(latest_first).alias("place")).filter("place <= 3")
    taken = latest.groupBy("src").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.when(F.col("place") == 1, F.col("dst"))).alias("test"), F.max(F.when(F.col("place") == 2, F.col("dst"))).alias("validation"),
    ).filter("n = 3")
    held = taken.select("src", F.explode(F.array(*[F.struct(F.col(s).alias("dst"), F.lit(s).alias("split")) for s in ("test", "validation")])).alias("_h")).select("src", "_h.*")
    return usable.select("src", "dst", "weight").join(held, ["src", "dst"], "left").select("src", "dst", "weight", F.coalesce("split", F.lit("train")).alias("split"))


def dedupe_deliveries(log: DataFrame) -> DataFrame:
    """One row per distinct whole row (nulls equal), with the number of ``copies``."""
    cols = ["src", "dst", "weight", "rated_at", "received_at", "dataset"]
    return log.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))


def matrix_summary(log: DataFrame) -> DataFrame:
    """Per split: rows, missing weights, distinct cells, users, items and density."""
    t = log.select("src", "dst", "weight", split_label().alias("dataset"))
    base = t.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("weight").isNull(), 1)).alias("null_weight")
    )
    cells = t.groupBy("dataset", "src", "dst").agg(F.lit(1)).groupBy("dataset").agg(F.count(F.lit(1)).alias("cells"))
    users = t.groupBy("dataset", "src").agg(F.lit(1)).groupBy("dataset").agg(F.count(F.lit(1)).alias("users"))
    items = t.groupBy("dataset", "dst").agg(F.lit(1)).groupBy("dataset").agg(F.count(F.lit(1)).alias("items"))
    out = base.join(cells, "dataset").join(users, "dataset").join(items, "dataset")
    return out.select(
        "dataset", "rows", "null_weight", "cells", "users", "items",
        (F.col("cells").cast("double") / (F.col("users").cast("double") * F.col("items").cast("double"))).alias("density"),
    )


def item_stats(log: DataFrame) -> DataFrame:
    """Per item: ratings, distinct raters, mean weight, first and last rating time."""
    return log.groupBy(F.col("dst").alias("id")).agg(
        F.count(F.lit(1)).alias("ratings"), F.countDistinct("src").alias("raters"),
        F.mean("weight").alias("mean_weight"), F.min("rated_at").alias("first_rated"),
        F.max("rated_at").alias("last_rated"),
    )


def user_stats(log: DataFrame) -> DataFrame:
    """Per user: ratings, distinct items, mean weight and training rows."""
    return log.groupBy(F.col("src").alias("id")).agg(
        F.count(F.lit(1)).alias("ratings"), F.countDistinct("dst").alias("items"),
        F.mean("weight").alias("mean_weight"),
        F.count(F.when(split_label() == "train", 1)).alias("train_rows"),
    )


def late_report(log: DataFrame) -> DataFrame:
    """Per UTC arrival day: rows, undated rows, rows over a day late, largest delay in seconds."""
    delay = F.unix_micros("received_at") - F.unix_micros("rated_at")
    return log.groupBy(utc_day("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("rated_at").isNull(), 1)).alias("undated"),
        F.count(F.when(delay > F.lit(MICROS_PER_DAY), 1)).alias("late"),
        F.floor(F.max(delay) / F.lit(MICROS_PER_SECOND)).cast("bigint").alias("max_delay_seconds"),
    )


def approx_raters(log: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per item: estimated distinct raters from an HLL sketch (about 1% error, exact when small)."""
    return log.groupBy(F.col("dst").alias("id")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col("src"), lg_k)).cast("bigint").alias("raters")
    )

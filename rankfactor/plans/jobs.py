"""The batch jobs end to end: text files in, text files or tables out.

* :func:`rank_link_files` - parse link files, rank every page, save ``(id,rank)`` lines.
* :func:`train_rating_files` - parse training rating files, learn W and H, save both.
* :func:`evaluate_model_files` - score test (and validation) rating files against a saved model.
* :func:`export_predictions` - write every user-item prediction of a saved model.
* :func:`merge_ratings_table` - upsert a batch of the rating log into a current-ratings table.
* :func:`write_deduplicated_log` - write the rating log without duplicate deliveries.

Malformed input lines never stop a job silently: they are written with their
path, line number and text to ``rejects_path`` when one is given, and in
strict mode the first one fails the job instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfactor.ledger import StepLedger
from rankfactor.operators import factorization as NMF
from rankfactor.operators import rating_log as L
from rankfactor.operators import ranking as R
from rankfactor.operators import scoring as S
from rankfactor.plans.ratings_table import merge_sources
from rankfactor.sources import read_factors, read_links, read_ratings, write_factors, write_predictions, write_ranks


def _set_aside(bad: DataFrame, rejects_path: str | None) -> None:
    if rejects_path is not None:
        bad.write.mode("errorifexists").parquet(rejects_path)


def rank_link_files(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    reset_prob: float = 0.15,
    max_iter: int = 100,
    tol: float = 1e-4,
    strict: bool = False,
    rejects_path: str | None = None,
    steps_path: str | None = None,
) -> R.PageRank:
    """Rank the pages of the link files under ``input_path`` and save the ranks, highest first.

    With ``steps_path`` finished steps are noted there, and a job that is started
    again goes on after the last one; this needs a checkpoint folder that outlives it.
    """
    edges, bad = read_links(spark, input_path, strict=strict)
    ledger = StepLedger(spark, steps_path) if steps_path else None
    result = R.pagerank(edges.select("src", "dst"), max_iter=max_iter, reset_prob=reset_prob, tol=tol, ledger=ledger)
    _set_aside(bad, rejects_path)
    write_ranks(result.ranks, output_path)
    return result


def train_rating_files(
    spark: SparkSession,
    input_path: str,
    output_prefix: str,
    k: int = 20,
    max_iter: int = 40,
    learn_rate: float = 0.01,
    reg: float = 0.1,
    seed: int = 42,
    init_prefix: str | None = None,
    strict: bool = False,
    rejects_path: str | None = None,
    steps_path: str | None = None,
) -> NMF.Factorization:
    """Learn W and H from the rating files under ``input_path``; save at ``output_prefix + 'W'/'H'``.

    With ``init_prefix`` the run continues from a saved model (vectors of
    ids on no cell are carried through).  Vertex 0 is trained but left out
    of both outputs.  ``steps_path`` works as in :func:`rank_link_files`.
    """
    cells, bad = read_ratings(spark, input_path, strict=strict)
    init = None
    if init_prefix is not None:
        model, bad_model = read_factors(spark, init_prefix, k, strict=strict)
        bad = bad.unionByName(bad_model)
        init = model.select("id", "features")
    ledger = StepLedger(spark, steps_path) if steps_path else None
    result = NMF.nmf(cells.select("src", "dst", "weight"), k, max_iter, learn_rate, reg, seed, init=init, ledger=ledger)
    _set_aside(bad, rejects_path)
    write_factors(result.factors, output_prefix, drop_zero=True)
    return result


def evaluate_model_files(
    spark: SparkSession,
    model_prefix: str,
    test_path: str,
    validation_path: str | None = None,
    k: int = 20,
    scale: float = 5.0,
    strict: bool = False,
    rejects_path: str | None = None,
) -> DataFrame:
    """One row of error figures per scored set (``test`` and, if given, ``validation``)."""
    model, bad = read_factors(spark, model_prefix, k, strict=strict)
    sets = [("test", test_path)] + ([("validation", validation_path)] if validation_path else [])
    out = None
    for label, path in sets:
        cells, bad_cells = read_ratings(spark, path, strict=strict)
        bad = bad.unionByName(bad_cells)
        summary = S.error_summary(S.residuals(cells.select("src", "dst", "weight"), model, k), scale=scale)
        summary = summary.select(F.lit(label).alias("dataset"), "*")
        out = summary if out is None else out.unionByName(summary)
    _set_aside(bad, rejects_path)
    return out


def export_predictions(spark: SparkSession, model_prefix: str, output_prefix: str, k: int = 20) -> None:
    """Write ``src dst prediction`` lines for every user and item at ``output_prefix + 'product'``."""
    model, _ = read_factors(spark, model_prefix, k)
    write_predictions(S.reconstruct(model, k), output_prefix)


def merge_ratings_table(spark: SparkSession, table_path: str, rows: DataFrame, batch_id: str) -> DataFrame:
    """Upsert log ``rows`` into the current-ratings table at ``table_path``; returns the current table.

    A batch whose id or whose rows were merged before changes nothing.  Rows that
    may come again in other batches are told apart by their files: see
    :func:`ratings_table.merge_rating_files`.
    """
    # Equal rows give equal figures in any order.
    row = F.xxhash64(*sorted(rows.columns))
    figures = rows.agg(F.count(F.lit(1)), F.bit_xor(row), F.sum(F.shiftright(row, 32))).first()
    return merge_sources(spark, table_path, [batch_id], lambda _: rows, " ".join(map(str, figures)))


def write_deduplicated_log(log: DataFrame, path: str) -> None:
    """Write the rating log with duplicate deliveries folded into a ``copies`` count."""
    L.dedupe_deliveries(log).write.mode("errorifexists").parquet(path)

"""From raw documents to a tokenized training mix, stage by stage.

Each stage takes ``(spark, docs, folder)`` and returns a table; :func:`run` writes
it as Parquet and hands it to the next one.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfactor.llm import bpe, mixing, quality, secrets, simhash
from rankfactor.llm.blocks import written
from rankfactor.llm.queries import source_targets
from rankfactor.llm.tables import words_of


def _beside(*columns: str | Column) -> list[str | Column]:
    """The named columns next to the whole document, so that columns an operator adds meet none of the document's own."""
    return [F.struct("*").alias("_row"), *columns]


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject.

    Null and empty texts have no words and go.  Repeated rows are judged alike.
    """
    statistics = written(quality.text_statistics(docs.select(*_beside("text", "lang", "source"))).drop("text"), "text-statistics")
    return quality.judge_quality(statistics, quality.fit_quality(statistics)).filter("kept").select("_row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest id.

    Repeated rows are near duplicates, so one stays.  A document without an id
    stays only where its group has no other.
    """
    content = F.xxhash64(*docs.columns).alias("_content")
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", content.alias("content")).alias("doc_id")
    groups = simhash.near_duplicates(docs.select(row, "text"), shingle=3, bits=2)
    kept = groups.filter("doc_id = component_id").select(F.col("doc_id.content").alias("_content")).distinct()
    return docs.select(*_beside(content)).join(kept, "_content").dropDuplicates(["_content"]).select("_row.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask the secrets in all texts; ``n_chars`` follows where a text changed.  Null and empty texts stay."""
    forest = secrets.fit_forest(secrets.starter_findings(spark))
    masked = secrets.scan_secrets(docs.select(*_beside("text")), forest)
    length = F.when(F.size("secrets") > 0, F.length("text").cast("long")).otherwise(F.col("_row.n_chars"))
    changed = {"text": F.col("text"), "n_chars": length}
    return masked.select(*[changed.get(name, F.col("_row")[name]).alias(name) for name in docs.columns])


def mix_to_targets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target shares.

    A null source is a source of its own.
    """
    sized = docs.select(*_beside("doc_id", "text", "source", F.size(words_of("text")).cast("long").alias("size")))
    targets = written(source_targets(written(sized.select("source", "size"), "document-sizes")), "source-targets")
    mixed = mixing.mix_sources(sized, targets).filter("copies > 0")
    return mixed.select("_row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("_row.*")


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode each document; ``exact`` says whether its ids decode to the same text.  A null text has no tokens."""
    definition = bpe.read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    coded = bpe.encode_and_decode(docs, definition)
    return coded.select("doc_id", "lang", "source", "n_tokens", "ids", (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("exact"))


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", drop_near_duplicates),
    ("secret scans", mask_secrets),
    ("source mix", mix_to_targets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

"""Named queries over a folder of tables: each applies one corpus operator to a whole table."""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfactor.llm import bpe, collisions, filter_audit, lattice, merkle, mixing, quality, repeats, secrets, simhash, suffix_dedup, topk, warc
from rankfactor.llm.blocks import written
from rankfactor.llm.tables import group_key, with_groups, words_of
from rankfactor.operators.ordering import with_position
from rankfactor.sources.tables import table

SOURCE_WEIGHTS = (5, 2, 1)


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of each document and whether the quality rules keep it."""
    docs = table(spark, folder, "documents").select("doc_id", "lang", "source", "text")
    statistics = written(quality.text_statistics(docs).drop("text"), "text-statistics")
    return quality.judge_quality(statistics, quality.fit_quality(statistics)).drop("lang", "source")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best inner products of every fiftieth vector, components in steps of 1/256."""
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = table(spark, folder, "embeddings").filter(finite).select("vec_id", steps.alias("embedding"))
    return topk.top_k(vectors, vectors.filter(F.col("vec_id") % 50 == 0), k=5)


def remove_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without byte strings of 200 that occur again."""
    found = suffix_dedup.remove_repeated_strings(table(spark, folder, "documents"), length=200)
    return found.select("doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def source_targets(docs: DataFrame) -> DataFrame:
    """Size and target of each source; weights repeat in the order of source names, null last."""
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    placed = with_position(sizes, F.col("source").isNull(), F.col("source"))
    weight = F.array(*[F.lit(w) for w in SOURCE_WEIGHTS])[((F.col("position") - 1) % len(SOURCE_WEIGHTS)).cast("int")]
    return mixing.share_out(written(placed.withColumn("weight", weight).drop("position"), "sources"), most=3)


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix to target weights takes of each document."""
    texts = table(spark, folder, "documents")
    docs = written(texts.select("doc_id", "source", F.size(words_of("text")).cast("long").alias("size")), "document-sizes")
    targets = written(source_targets(docs), "source-targets")
    mixed = mixing.mix_sources(docs, targets, identity=("doc_id", "size")).withColumn("_key", group_key("source"))
    known = written(targets.select(group_key("source").alias("_key"), "source_size", "target"), "source-keys")
    return with_groups(mixed, known, "_key").select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    return simhash.near_duplicates(table(spark, folder, "documents"), shingle=3, bits=2)


def _held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))


def score_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of each document under a piece lattice learned from six sevenths of them."""
    docs = table(spark, folder, "documents")
    pieces = lattice.read_pieces(_tokenizer("piece_bpe_32k.model"))
    scored = lattice.score_texts(docs, pieces, ~_held_out(), classes="lang")
    return scored.withColumn("held_out", _held_out())


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, look them up in the capture index and read them back."""
    return warc.archive_and_read(table(spark, folder, "pages")).drop("payload")


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets found in each document, with their places."""
    forest = secrets.fit_forest(secrets.starter_findings(spark))
    found = secrets.scan_secrets(table(spark, folder, "documents").select("doc_id", "text"), forest)
    return found.select("doc_id", "n_candidates", F.size("secrets").cast("long").alias("n_secrets"), "secrets")


def encode_and_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of each document's ids and of the text decoded from them."""
    definition = bpe.read_definition(_tokenizer("byte_bpe_50k.json"))
    coded = bpe.encode_and_decode(table(spark, folder, "documents").select("doc_id", "text"), definition)
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def remove_repeated_windows(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without windows of 35 words that occur again."""
    found = repeats.remove_repeated_windows(table(spark, folder, "documents"), window=35)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def audit_filters(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five filters removes from each source, in all 120 orders."""
    return filter_audit.audit_documents(table(spark, folder, "documents"), table(spark, folder, "labels"))


def prove_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A proof for each document in a manifest of all, and whether it still holds where every fifth text is changed."""
    docs = table(spark, folder, "documents")
    fields = [merkle.field(c) for c in ("doc_id", "source", "lang", "n_chars")]
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    chosen = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    leaves = docs.select(
        "doc_id", "source", merkle.digest(*fields, merkle.field("text")).alias("leaf"), F.when(chosen, merkle.digest(*fields, merkle.field(lowered))).alias("changed")
    )
    proofs = merkle.build_manifest(leaves, extra=("changed",))
    beside = F.array_join(F.flatten(F.transform("path", lambda x: F.array(x["left"], x["right"]))), "")
    proven = proofs.withColumn("folded_root", merkle.fold(F.coalesce("changed", "leaf"), F.col("path")))
    return proven.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(beside, 256).alias("proof_sha256"), "folded_root", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified")
    )


def neighbours_by_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector, found by collision counting."""
    vectors = table(spark, folder, "embeddings")
    return collisions.nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 100 == 0), k=10)

"""The corpus pipeline stage by stage, on odd documents with columns named like those the stages add.

All texts and the secret here are made up for the tests.
"""

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, copies int, secrets string, n_words double"


def prose(seed, words=80):
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdefghij", k=r.randint(2, 8))) for _ in range(words))


def row(doc_id, text, source="a"):
    return doc_id, text, "en", source, len(text or ""), f"size {doc_id}", 7, f"secrets {doc_id}", 0.5


@pytest.fixture(scope="module")
def rows():
    clean = [row(i, prose(i), "ab"[i % 2]) for i in range(1, 61)]
    long = row(61, prose(61, 60_000))
    return [*clean, clean[0], long, row(62, None), row(63, ""), row(None, prose(64)), row(65, prose(65), None)]


def by_id(frame):
    return {r.doc_id: r for r in frame.collect()}


def own(r):
    return r.size, r.copies, r.secrets, r.n_words


def test_quality_stage_keeps_prose_and_columns(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = pipeline.keep_good_texts(spark, docs, "")
    assert kept.columns == docs.columns
    got = by_id(kept)
    assert {62, 63}.isdisjoint(got) and set(range(1, 61)) <= set(got)
    assert own(got[5]) == ("size 5", 7, "secrets 5", 0.5)
    assert sum(r.doc_id == 1 for r in kept.collect()) == 2


def test_near_duplicate_stage_keeps_one_of_each_group(spark, rows):
    docs = spark.createDataFrame([*rows, row(99, rows[4][1])], SCHEMA)
    kept = pipeline.drop_near_duplicates(spark, docs, "").collect()
    ids = [r.doc_id for r in kept]
    assert ids.count(1) == 1 and 5 in ids and 99 not in ids and ids.count(None) == 1
    assert {62, 63} & set(ids) == {62}  # both have no words
    assert all(own(r) == (f"size {r.doc_id}", 7, f"secrets {r.doc_id}", 0.5) for r in kept)


def test_secret_stage_masks_texts_only(spark, rows):
    hidden = "0f3a9c51b7e24d68a0c5f19e8b7d6a43c2e1f098"
    docs = spark.createDataFrame([*rows, row(70, f"{prose(7)} token = \"{hidden}\" {prose(8)}")], SCHEMA)
    got = by_id(pipeline.mask_secrets(spark, docs, ""))
    assert hidden not in got[70].text and got[70].n_chars == len(got[70].text)
    assert own(got[70]) == ("size 70", 7, "secrets 70", 0.5)
    assert got[61].text == rows[61][1] and got[62].text is None and got[63].text == ""


def test_mix_stage_returns_whole_documents(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = pipeline.mix_to_targets(spark, docs, "")
    assert mixed.columns == docs.columns
    known = {tuple(r) for r in rows}
    assert all(tuple(r) in known for r in mixed.collect())


def test_token_stage_decodes_to_the_same_text(spark, rows):
    coded = pipeline.tokenize(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert len(coded) == len(rows) and all(r.exact for r in coded)
    assert all((r.n_tokens == 0) == (r.doc_id in (62, 63)) for r in coded)


def test_pipeline_runs_on_documents_and_on_an_empty_table(spark, rows, scratch):
    for name, some in (("full", rows), ("empty", [])):
        spark.createDataFrame(some, SCHEMA).write.parquet(f"{scratch}/{name}/documents.parquet")
        out = pipeline.run(spark, f"{scratch}/{name}")
        assert (out.count() > 0) == bool(some)

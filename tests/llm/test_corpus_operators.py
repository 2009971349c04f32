"""Each corpus operator against a brute-force version on small rows, odd ones included.

All texts, ids and secrets here are made up for the tests.
"""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.core.broadcast import Broadcast
from pyspark.sql import functions as F

from rankfactor.llm import bpe, lattice, mixing, quality, repeats, secrets, simhash, suffix_dedup, suffixes, topk, warc
from rankfactor.llm.blocks import written

SEPARATORS = " \t\n\x0b\x0c\r"


@pytest.fixture(scope="module")
def texts():
    r = random.Random(5)
    word = lambda: "".join(r.choices("abcdeé", k=r.randint(1, 6)))
    passage = " ".join(word() for _ in range(60))
    out = [" ".join(word() for _ in range(r.randint(1, 120))) for _ in range(60)]
    out += [f"{out[i]} {passage} {out[i + 1]}" for i in range(8)] + [out[3]] * 4
    return [None, "", " \t\n", " ", "a " * 90, "x" * 700, "A b\n\nA b\n" * 9, *out]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i if i != 5 else None, t, None if i % 7 == 0 else "en", f"s{i % 3}" if i % 5 else None, i) for i, t in enumerate(texts)]
    rows.append(rows[-1])  # a repeated row
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, block long")


def split(text):
    return [w for w in "".join(" " if c in SEPARATORS else c for c in text or "").split(" ") if w]


def without_repeats(items, width):
    """Keep flags of each sequence after removing windows that start twice or more."""
    seen = Counter(tuple(x[i : i + width]) for x in items for i in range(len(x) - width + 1))
    flags = []
    for x in items:
        keep = [True] * len(x)
        for i in range(len(x) - width + 1):
            if seen[tuple(x[i : i + width])] > 1:
                keep[i : i + width] = [False] * width
        flags.append(keep)
    return flags


def test_repeated_windows(docs):
    rows = docs.select("doc_id", "text").collect()
    words = [split(r.text) for r in rows]
    want = sorted((" ".join(w for w, k in zip(x, keep) if k), len(x), keep.count(False)) for x, keep in zip(words, without_repeats(words, 35)))
    assert sorted((r.kept, r.n_words, r.n_removed) for r in repeats.remove_repeated_windows(docs).collect()) == want


def test_repeated_strings(docs):
    raw = [(r.text or "").encode() for r in docs.select("text").collect()]
    want = sorted((bytes(b for b, k in zip(x, keep) if k), len(x), keep.count(False)) for x, keep in zip(raw, without_repeats(raw, 200)))
    assert sorted((bytes(r.kept), r.n_bytes, r.n_removed) for r in suffix_dedup.remove_repeated_strings(docs).collect()) == want


def test_text_around_a_common_phrase_is_not_sorted_in_one_place(spark, monkeypatch):
    r = random.Random(8)
    word = lambda n: "".join(r.choices("abcdefgh", k=n))
    phrase, tail = word(190), word(60)
    raw = [f"{word(150)}{phrase}{tail if i % 9 == 0 else word(60)}{word(90)}" for i in range(300)]
    want = sorted("".join(c for c, k in zip(x, keep) if k) for x, keep in zip(raw, without_repeats(raw, 200)))
    monkeypatch.setattr(suffix_dedup, "SHARD_BYTES", 1 << 14)
    rows = spark.createDataFrame(list(enumerate(raw)), "doc_id long, text string")
    sort = suffix_dedup.repeated_starts

    def bounded(pieces, often, length):
        assert sum(map(len, pieces)) < 4 << 14
        return sort(pieces, often, length)

    monkeypatch.setattr(suffix_dedup, "repeated_starts", bounded)
    assert sorted(bytes(x.kept).decode() for x in suffix_dedup.remove_repeated_strings(rows).collect()) == want
    assert any(len(x) < 490 for x in want)


@pytest.mark.parametrize("letters", [1, 2, 20])
def test_suffix_order(letters):
    r = np.random.default_rng(letters)
    for n in (1, 2, 50, 250):
        text = r.integers(0, letters, n)
        order, shared = suffixes.sort_suffixes(text, 9)
        want = sorted(range(n), key=lambda i: text[i:].tolist())
        same = lambda a, b: len(os.path.commonprefix([text[a : a + 9].tolist(), text[b : b + 9].tolist()]))
        assert order.tolist() == want
        assert shared.tolist() == [0, *map(same, want, want[1:])]


def test_queues_spill_and_keep_order():
    queues = suffixes.LetterQueues(limit=8)
    for i in range(5):
        queues.push(np.array([1, 2]), np.array([i, i + 10]), np.array([i, i]))
    assert queues.pop(2)[0].tolist() == [10, 11, 12, 13, 14]


def test_quality_keeps_clean_and_rejects_junk(spark):
    r = random.Random(1)
    clean = [(i, " ".join("".join(r.choices("etaoinshr", k=r.randint(2, 8))) for _ in range(r.randint(60, 400)))) for i in range(200)]
    junk = [(1000 + i, " ".join("".join(r.choices("etaoin", k=4)) + "###$$" for _ in range(100))) for i in range(8)] + [(2000, None), (2001, "a b")]
    stats = written(quality.text_statistics(spark.createDataFrame(clean + junk, "doc_id long, text string").withColumn("lang", F.lit("en")).withColumn("source", F.lit(None).cast("string"))), "s")
    kept = {x.doc_id for x in quality.judge_quality(stats, quality.fit_quality(stats)).filter("kept").collect()}
    assert kept == {i for i, _ in clean}


def test_mix_reaches_targets_and_repeats(spark):
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 10 == 0, None).when(F.col("id") % 10 < 8, "big").otherwise("small").alias("source"), (F.col("id") % 50).alias("size"))
    sources = written(rows.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", F.lit(1)), "t")
    targets = written(mixing.share_out(sources), "t")
    assert all(x.target <= 3 * x.source_size + 1e-6 for x in targets.collect())
    taken = lambda: sorted(mixing.mix_sources(rows, targets, identity=("doc_id",)).select("doc_id", "source", "copies", "size").collect(), key=lambda x: x.doc_id)
    once = taken()
    assert once == taken() and max(x.copies for x in once) <= 3
    for x in targets.collect():
        assert abs(sum(y.copies * y["size"] for y in once if y.source == x.source) - x.target) <= 100


def test_near_duplicates_link_by_bits(docs):
    got = simhash.near_duplicates(docs, bits=6).collect()
    prints = {r.doc_id: int(r.fingerprint, 16) for r in got}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 6:
                    low = min((group[x] for x in (a, b) if group[x] is not None), default=None)
                    group[a] = group[b] = low
        if all(group[a] == group[b] for a in prints for b in prints if (prints[a] ^ prints[b]).bit_count() <= 6):
            break
    assert {r.doc_id: r.component_id for r in got} == group


def test_later_links_keep_earlier_ones():
    labels = np.array([0, 1, 2, 2, 2])
    simhash.join_labels(labels, np.array([1, 0]), np.array([3, 4]))
    assert labels.tolist() == [0] * 5


@pytest.mark.parametrize("compare", [1 << 24, 1 << 12])
def test_chains_hold_over_several_leaves(monkeypatch, compare):
    monkeypatch.setattr(simhash, "_COMPARE", compare)
    r = np.random.default_rng(4)
    steps = np.uint64(1) << r.integers(0, 64, (3, 2000)).astype(np.uint64)
    chains = np.bitwise_xor.accumulate(np.column_stack([r.integers(0, 1 << 63, 3).astype(np.uint64), steps]), axis=1)
    prints = r.permutation(np.unique(chains))
    labels = simhash.group_labels(prints, np.zeros(len(prints), bool), 1)
    assert [len(np.unique(labels[np.isin(prints, chain)])) for chain in chains] == [1, 1, 1]
    assert len(np.unique(labels)) == 3


def test_top_k(spark):
    r = random.Random(2)
    rows = [(i, [float(r.randint(-20, 20)) for _ in range(40)]) for i in range(150)] + [(500, None), (501, [float("nan")] * 40), (502, [None] * 40), (None, [1.0] * 40), (503, []), (504, [1.0] * 40), (505, [1.0] * 40)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    sound = {i: np.resize(np.append(v, [0] * 40), 40) if v == [] else np.array(v) for i, v in rows if i is not None and v is not None and all(x is not None and x == x for x in v)}
    want = set()
    for q in (i for i in sound if i % 50 == 0):
        best = sorted((-int(sound[q] @ v), i) for i, v in sound.items() if i != q)[:5]
        want |= {(q, n, i, -s) for n, (s, i) in enumerate(best, 1)}
    assert set(map(tuple, topk.top_k(vectors, vectors.filter("vec_id % 50 = 0")).collect())) == want


def test_one_block_of_queries_is_held_at_a_time(spark, monkeypatch):
    vectors = spark.range(60).select(F.col("id").alias("vec_id"), F.array(F.col("id").cast("double"), F.lit(1.0)).alias("embedding"))
    share, release, held, blocks = SparkContext.broadcast, Broadcast.destroy, set(), []

    def broadcast(self, value):
        assert not held
        block = share(self, value)
        held.add(id(block))
        blocks.append(block)
        return block

    def destroy(self, blocking=False):
        held.discard(id(self))
        release(self, blocking)

    monkeypatch.setattr(SparkContext, "broadcast", broadcast)
    monkeypatch.setattr(Broadcast, "destroy", destroy)
    monkeypatch.setattr(topk, "QUERY_NUMBERS", 30)
    found = topk.top_k(vectors, vectors, k=1).collect()
    assert len(blocks) == 4
    assert {(r.query_id, r.vec_id) for r in found} == {(0, 1), (59, 58), *((i, 59) for i in range(1, 59))}


def test_archives_round_trip(spark):
    rows = [(3, "http://a.example/x y", "<p>" + "z" * 200), (1, None, "<p>" + "z" * 200), (2, "http://b.example:80/", "short"), (4, "http://b.example:80/", "short"), (5, "http://[broken", None), (6, "", "é\r\n\r\n" * 60)]
    got = {r.page_id: r for r in warc.archive_and_read(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert len(got) == 6 and (got[3].record_type, got[3].refers_to) == ("revisit", 1)
    for i, _, html in rows:
        raw = (html or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(raw), hashlib.sha256(raw).hexdigest())
        assert i == 3 or (got[i].record_type == "response" and bytes(got[i].payload) == raw)


def test_pages_with_odd_urls_come_back(spark):
    urls = [" http://a.example/", "\thttp://a.example/b", "http://a.exa\tmple/c", "http://a.example/d\r\ne", "\n", " ", "http://É.example/", "http://a.example/%20 f\n"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("html", F.lit("<p>"))
    assert sorted(r.page_id for r in warc.archive_and_read(pages).collect()) == list(range(len(urls)))


def test_lookups_read_ranges_of_archives(spark, scratch, monkeypatch):
    pages = spark.range(30).select(F.col("id").alias("page_id"), F.lit("http://a.example/").alias("url"), F.repeat(F.col("id").cast("string"), 90).alias("html"))
    warc.write_archives(pages, f"{scratch}/archives")
    archives = warc.index_archives(spark, f"{scratch}/archives")
    keys = spark.createDataFrame([(warc.record_key("http://a.example/", i),) for i in (3, 17)], "key string")
    places = warc.find_captures(archives, keys)
    want = [(3, b"3" * 90), (17, b"17" * 90)]
    unread = warc.Archives(archives.files.withColumn("content", F.lit(None).cast("binary")), archives.blocks)
    assert sorted((r.page_id, bytes(r.payload)) for r in warc.read_captures(unread, places).collect()) == want
    monkeypatch.setattr(warc, "can_open", lambda files: False)
    assert sorted((r.page_id, bytes(r.payload)) for r in warc.read_captures(archives, places).collect()) == want


def test_archives_and_read_tasks_are_bounded(spark, scratch):
    drawn = F.concat_ws("", *[F.sha2(F.concat("id", F.lit(f" {i}")), 256) for i in range(20)])
    pages = spark.range(0, 600, 1, 2).select(F.col("id").alias("page_id"), F.lit("http://a.example/").alias("url"), drawn.alias("html"))
    warc.write_archives(pages, f"{scratch}/archives", archive_bytes=128 << 10)
    sizes = [os.path.getsize(f"{scratch}/archives/{f}") for f in os.listdir(f"{scratch}/archives") if f.startswith("part-")]
    assert len(sizes) > 4 and max(sizes) <= 128 << 10
    archives = warc.index_archives(spark, f"{scratch}/archives")
    keys = pages.select(F.concat(F.lit(warc.record_key("http://a.example/", 0)[:-1]), F.col("page_id").cast("string")).alias("key"))
    read = warc.read_captures(archives, warc.find_captures(archives, keys), range_bytes=64 << 10)
    tasks = read.withColumn("task", F.spark_partition_id())
    assert tasks.select("task").distinct().count() > 4
    assert sorted((r.page_id, bytes(r.payload).decode()) for r in read.collect()) == [(r.page_id, r.html) for r in pages.orderBy("page_id").collect()]


def test_a_large_record_keeps_to_one_archive(spark, scratch):
    r = random.Random(3)
    large = "".join(r.choices("abcdefgh", k=100_000)) * 200
    rows = [(1, "http://a.example/", large), (2, "http://b.example/", "small")]
    got = {x.page_id: bytes(x.payload) for x in warc.archive_and_read(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: large.encode(), 2: b"small"}


def test_token_ids_match_the_library(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    from tokenizers import Tokenizer

    known = Tokenizer.from_file(path)
    odd = ["<|endoftext|> a  b\n\n c", "aaaaaaaa", "it's I'LL 12²", "日本語" * 50]
    rows = docs.select("text").union(docs.sparkSession.createDataFrame([(t,) for t in odd], "text string"))
    definition = bpe.read_definition(path)
    for r in bpe.decode_ids(bpe.encode_texts(rows.withColumn("old", F.col("text")), definition), definition).collect():
        ids = known.encode(r.old or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == ids and r.text == known.decode(ids, skip_special_tokens=False)
    apart = bpe.decode_ids(bpe.encode_texts(rows, definition), definition, text="decoded")
    together = bpe.encode_and_decode(rows, definition).select(*apart.columns)
    assert sorted(map(repr, together.collect())) == sorted(map(repr, apart.collect()))


def test_known_words_take_bounded_memory(monkeypatch):
    coder = bpe.ByteBpe(bpe.read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))
    texts = [f"word{i} next{i}  last{i}" for i in range(40)]
    want = [coder.encode([t]) for t in texts]
    monkeypatch.setattr(bpe, "CACHE_BYTES", 2000)
    coder.held = 1 << 40
    assert [coder.encode([t]) for t in texts] == want and coder.held < 5000


def segmentations(word, pieces):
    """All ways to spell a word with pieces, letters without a piece in bytes."""
    if not word:
        yield []
    for end in range(1, len(word) + 1):
        if word[:end] in pieces:
            yield from ([word[:end], *rest] for rest in segmentations(word[end:], pieces))
    if word and word[0] not in pieces:
        yield from ([*(f"<0x{b:02X}>" for b in word[0].encode()), *rest] for rest in segmentations(word[1:], pieces))


def test_lattice_sums_all_segmentations():
    pieces = [f"<0x{b:02X}>" for b in range(256)] + ["▁", "▁a", "a", "b", "ab", "▁ab", "abba", "xy"]
    chance = dict(zip(pieces, np.random.default_rng(3).dirichlet(np.ones(len(pieces)))))
    words = ["ab", "", "abbaab", "é", "xyx", "aébab", "\0", "b"]
    read = lattice.PieceLattice(pieces, np.log(list(chance.values())))
    want, expected = [], Counter()
    for word in words:
        ways = [(way, np.prod([chance[p] for p in way])) for way in segmentations("▁" + word, chance)]
        want.append(sum(p for _, p in ways))
        for way, p in ways:
            for piece in way:
                expected[piece] += p / want[-1]
    assert np.allclose(read.score(words), np.log(want))
    assert np.allclose(read.expected(words), [expected[p] for p in pieces])


def test_pieces_are_fitted_until_little_is_gained(spark):
    pieces = [f"<0x{b:02X}>" for b in range(256)] + ["▁", "a", "b", "c", "ab", "▁ab", "bc", "abc", "▁c", "ca"]
    r = random.Random(6)
    words = ["".join(r.choices(["abc", "ab", "c", "ca"], k=r.randint(1, 5))) for _ in range(200)]
    table = written(spark.createDataFrame([(w, [1]) for w in sorted(set(words))], "word string, counts array<long>"), "w")
    fit = lambda *steps: lattice.PieceLattice(pieces, lattice.fit_pieces(table, pieces, *steps)).score(sorted(set(words))).mean()
    once, usual, long = fit(1), fit(), fit(12)
    assert usual - once > 0.5 * (long - once) > 0


def test_secrets_are_masked_in_whole_texts(spark):
    # All credentials here are made up for the test.
    r = random.Random(12)
    hexed, mixed = (lambda: "".join(r.choices("0123456789abcdef", k=40))), (lambda: "".join(r.choices("abcdefghijkABCDEFGHIJK0123456789", k=40)))
    forms = [("api_key=", hexed), ("export CLIENT_SECRET=", mixed), ("https://a.example/x?token=", hexed), ("password: ", mixed), ('token = "', hexed), ("", mixed), ("we then ran it with ", mixed)]
    rows = [(f"{before}{make()}", before) for before, make in forms for _ in range(20)]
    harmless = ["see /usr/lib/python3/docs/index.html", "getUserNameFromDataFile2", "commit 0123456789abcdef0123456789abcdef01234567", "name=value", "x" * 40, "order 1234567890123456"]
    texts = spark.createDataFrame([*rows, *[(t, t) for t in harmless]], "text string, want string")
    found = secrets.scan_secrets(texts, secrets.fit_forest(secrets.starter_findings(spark))).collect()
    for before, _ in forms:
        masked = [x.text == before + secrets.MASK for x in found if x.want == before]
        assert np.mean(masked) >= 0.9, before
    assert [x.text for x in found if x.want in harmless] == harmless


def test_short_values_are_secrets_where_they_are_named_so(spark):
    """Passwords and texts are made up."""
    rows = [("password=", "hunter2hunt3", " here"), ("password: ", "hunter2hunter", "\n"), ('login {"client_secret": "', "qWzRtPlKxVbN", '"}'), ("DB_PASSWORD_MAIN='", "Tr0ub4dor&3", "'; go on")]
    clean = ["the password: required for all", "token: string", "he kept the secret: nobody knew", "hunter2hunt3 alone", "password=", "", None]
    texts = spark.createDataFrame([(b + v + a, b + secrets.MASK + a) for b, v, a in rows] + [(t, t) for t in clean], "text string, want string")
    found = secrets.scan_secrets(texts, secrets.fit_forest(secrets.starter_findings(spark))).collect()
    assert [r.text for r in found] == [r.want for r in found]


def test_forest_tells_secrets_on_held_out_findings(spark):
    findings = secrets.starter_findings(spark, 3000)
    forest = secrets.fit_forest(findings)
    other = secrets.starter_findings(spark, 800, seed=99).collect()
    said = secrets.probability(forest, [secrets.features(x.before, x.value, x.after) for x in other]) >= 0.5
    assert np.mean([bool(x.label) == s for x, s in zip(other, said)]) > 0.95

"""The manifest against a plain tree of hashes; all rows are made up for the test."""

import hashlib
import random
import zlib

from rankfactor.llm import queries

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, path string, leaf string"


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    doc_id, _, lang, source, n_chars = row[:5]
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)])


def tree(digests):
    """The root, and for each leaf the digests left and right of its path."""
    paths, nodes = [[] for _ in digests], [[d, [i]] for i, d in enumerate(digests)]
    while len(nodes) > 1:
        runs = [nodes[i : i + 16] for i in range(0, len(nodes), 16)]
        for run in runs:
            for i, (_, below) in enumerate(run):
                for place in below:
                    paths[place].append(("".join(d for d, _ in run[:i]), "".join(d for d, _ in run[i + 1 :])))
        nodes = [[h(*[d for d, _ in run]), [i for _, below in run for i in below]] for run in runs]
    return nodes[0][0], paths


def expected(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: r[0]):
        groups.setdefault(row[3], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {name: tree([leaf(r, r[1]) for r in groups[name]]) for name in names}
    root, tops = tree([trees[name][0] for name in names])
    out = {}
    for name, top in zip(names, tops):
        for row, path in zip(groups[name], trees[name][1]):
            folded = leaf(row, row[1])
            if zlib.crc32(str(row[0]).encode()) % 5 == 0 and row[1] is not None:
                folded = leaf(row, "".join(c.lower() if "A" <= c <= "Z" else c for c in row[1]))
            for left, right in path + top:
                folded = h(left, folded, right)
            proof = h(*[x for pair in path + top for x in pair])
            out[row[0]] = (leaf(row, row[1]), trees[name][0], root, proof, folded, folded == root)
    return out


def proofs(spark, scratch, name, rows):
    spark.createDataFrame([(*r, "p", "l") for r in rows], SCHEMA).write.parquet(f"{scratch}/{name}/documents.parquet")
    return queries.prove_documents(spark, f"{scratch}/{name}").collect()


def test_proofs_equal_a_plain_tree(spark, scratch):
    r = random.Random(1)
    ids = sorted({*range(300), *(r.getrandbits(62) for _ in range(60)), -5, -64, -65, 2**63 - 1, -(2**63)})
    texts = [None, "", "Ab É", "abc", "1:x", "Ünï" * 30_000]
    rows = [(i, r.choice(texts), r.choice(["en", None]), "hot" if i % 3 else r.choice([None, "", "é", "z", *map(str, range(20))]), r.choice([None, 5])) for i in ids]
    rows.append((1000, "A", None, "alone", 1))
    got = proofs(spark, scratch, "unique", rows)
    assert {x.doc_id: tuple(x)[1:] for x in got} == expected(rows) and len(got) == len(rows)


def test_repeated_and_missing_ids(spark, scratch):
    clean = [(i, f"Text {i}", "en", "a", 6) for i in range(40)]
    other = (7, "another text", "en", "a", 12)
    chosen = min((clean[7], other), key=lambda row: leaf(row, row[1]))
    got = proofs(spark, scratch, "repeated", [*clean, clean[3], clean[3], other, (None, "no id", "en", "a", 5), (None, "no id", "en", "b", 5)])
    want = expected([*clean[:7], chosen, *clean[8:]])
    assert sum(tuple(x)[1:] == want[3] for x in got if x.doc_id == 3) == 3
    assert sorted(x.folded_root is None for x in got if x.doc_id == 7) == [False, True]
    assert all(tuple(x)[1:] == want[x.doc_id] for x in got if x.doc_id is not None and x.folded_root)
    assert [(x.proof_sha256, x.verified) for x in got if x.doc_id is None] == [(None, False)] * 2
    assert len(got) == 45


def test_empty_table(spark, scratch):
    assert proofs(spark, scratch, "none", []) == []

"""The filter audit against plain Python sets; all texts are made up for the test."""

import random
from itertools import permutations

from rankfactor.llm import filter_audit


def failures(rows):
    out = {}
    for place, (doc_id, text, _) in enumerate(rows):
        text = text or ""
        words = [w for w in "".join(" " if c in "\t\n\x0b\x0c\r" else c for c in text).split(" ") if w]
        out[place] = {name for name, fails in {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text),
            "D": any(c in "#$%&*|" for c in text),
            "E": doc_id is not None and any(o is not None and o < doc_id and (t or "") == text for o, t, _ in rows),
        }.items() if fails}
    return out


def expected(rows, good, toxic):
    fails = failures(rows)
    parts = {s or "" for _, _, s in rows}
    out = {}
    for order in map("".join, permutations("ABCDE")):
        left = set(fails)
        for step, name in enumerate(order, 1):
            gone = {i for i in left if name in fails[i]}
            for part in parts:
                inside = {i for i in fails if (rows[i][2] or "") == part}
                here = gone & inside
                out[part, order, step] = [
                    len((left - gone) & inside), len(here), sum(name in fails[i] for i in inside - left), sum(fails[i] == {name} for i in inside),
                    sum(rows[i][0] in good for i in here), sum(rows[i][0] in toxic for i in here),
                ]
            left -= gone
    total = {}
    for (part, order, step), figures in out.items():
        total[part, order[step - 1]] = total.get((part, order[step - 1]), 0) + figures[1]
    return {k: (*v, total[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def test_audit_equals_sets(spark):
    r = random.Random(3)
    texts = [None, "", "A#", "x " * 70, "é " * 3 + "A" * 5]
    for _ in range(40):
        vocabulary = [f"w{i}" for i in range(r.choice([30, 500]))]
        words = [r.choice(vocabulary) for _ in range(r.choice([20, 49, 50, 90]))]
        texts.append(" ".join(w.upper() if r.random() < 0.1 else w for w in words) + r.choice(["", "", " $"]))
    rows = [(i, r.choice(texts), r.choice(["a", "b", None])) for i in range(90)] + [(None, texts[7], "a"), (None, texts[7], ""), (3, texts[8], "a")]
    rows += [rows[5], rows[5], (95, "word " * 40_000, "long")]
    labels = [(i, r.choice([0, 1, None]), r.choice([0, 1])) for i in range(0, 90, 2)] + [(200, 1, 1), (None, 1, 1)]
    docs = spark.createDataFrame([(*x, "extra") for x in rows], "doc_id long, text string, source string, good string")
    got = filter_audit.audit_documents(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    want = expected(rows, {i for i, q, _ in labels if q == 1 and i is not None}, {i for i, _, t in labels if t == 1 and i is not None})
    assert len(got) == len(want) and {(x.part, x.filter_order, x.step): tuple(x)[3:] for x in got} == want


def test_empty_table_has_no_parts(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert filter_audit.audit_documents(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0

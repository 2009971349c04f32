"""Secret scans: candidate strings judged by a random forest.

Patterns find long strings with digits, and strings of any kind that are given
to a name such as ``password``.  Most are no secrets but numbers, file names,
checksums or plain words, so a forest trained on labelled findings judges each
one by its length, character transitions, dictionary coverage, path and
neighbouring words.
"""

from __future__ import annotations

import random
import re
import string
import uuid
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# "=" only pads the end of a value; elsewhere it parts a name from its value.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.~-]{14,}(?:={1,2}(?![A-Za-z0-9+/_=.~-]))?")
LEAST_LENGTH = 16
# Values given to a credential's name may be short and without digits.
_NAMES = r"token|secret|passw|pwd|api.?key|private.?key|access.?key|auth|bearer|credential"
NAMED = re.compile(rf"(?:{_NAMES})[\w-]*[\"']?\s?(?:=>|:=|[:=])\s?[\"']?(?P<value>[^\s\"'`<>,;()\[\]{{}}]{{5,}}[^\s\"'`<>,;()\[\]{{}}.:!?])", re.I)
MASK = "[SECRET]"
# At most this many labelled findings train the forest.
TRAINING_ROWS = 20_000
_CONTEXT = 48

CREDENTIAL_WORDS = re.compile(_NAMES, re.I)
CHECKSUM_WORDS = re.compile(r"sha\d*|md5|commit|checksum|digest|hash|uuid|revision|build|version|order|card|phone|isbn", re.I)
# Words that names of files, variables and placeholders are made of.
DICTIONARY = re.compile(
    "access|account|address|admin|api|app|archive|auth|backup|base|build|cache|change|client|cloud|code|config|content|copy|count|create|data|date|default|delete|demo|"
    "deploy|dev|docs|domain|download|email|enter|error|event|example|file|final|folder|form|group|guide|here|home|host|html|http|image|index|info|insert|item|json|key|"
    "lang|level|lib|link|list|local|login|mail|main|manual|master|media|menu|message|model|module|name|node|note|number|object|order|page|param|pass|path|photo|place|"
    "post|prod|product|profile|project|public|query|release|replace|report|request|result|sample|screen|script|secret|section|security|server|service|session|setting|"
    "share|site|source|start|state|static|style|summary|system|table|target|task|temp|test|text|theme|time|title|token|type|update|upload|user|value|version|video|view|web|word|your", re.I,
)


def features(before: str, value: str, after: str) -> list[float]:
    """What the forest sees of a candidate and the text on both sides."""
    kind = np.frombuffer(bytes(_KIND[c] for c in value.encode("ascii", "replace")), np.uint8)
    near = before[-_CONTEXT:]
    words = " ".join(re.findall(r"\w+", near)[-3:])
    return [
        len(value),
        float(np.mean(kind[1:] != kind[:-1])) if len(kind) > 1 else 0.0,  # character transitions
        float(np.mean(kind == 2)), float(np.mean(kind == 1)), float(np.mean(kind == 3)),
        len(set(value)) / len(value),
        sum(map(len, DICTIONARY.findall(value))) / len(value),
        float(value.count("/")), float("://" in near[-12:] or near.endswith(("/", "\\", "@", "."))), float(bool(re.search(r"\.[a-z]{2,4}$", value))),
        float(bool(CREDENTIAL_WORDS.search(words))), float(bool(CHECKSUM_WORDS.search(words))),
        float(bool(re.search(r"[=:]\s*[\"']?$", near))), float(near[-1:] in ("'", '"') and after[:1] == near[-1:]),
    ]


_KIND = bytes(1 if chr(c).isupper() else 0 if chr(c).islower() else 2 if chr(c).isdigit() else 3 for c in range(128))


def candidates(text: str) -> list[tuple[int, int]]:
    """Start and end of what may be a secret, in order and without overlaps.

    These are the values given to a credential's name, from 6 characters on, and
    elsewhere strings of ``LEAST_LENGTH`` characters or more with a digit, without a
    leading ``name=``.
    """
    named = [found.span("value") for found in NAMED.finditer(text)]
    others = []
    for found in CANDIDATE.finditer(text):
        before = bisect_left(named, (found.end(),))
        apart = not before or named[before - 1][1] <= found.start()
        if apart and len(found[0]) >= LEAST_LENGTH and any(c.isdigit() for c in found[0]):
            others.append(found.span())
    return sorted(named + others)


def starter_findings(spark: SparkSession, n: int = 6000, seed: int = 7) -> DataFrame:
    """Labelled findings to begin with: ``before``, ``value``, ``after`` and ``label`` (1: a secret).

    All values are invented, drawn at random into common forms of credentials
    and of harmless strings.  The findings are what :func:`candidates` cuts out
    of ``n`` such lines.  Reviewed findings of one's own take their place.
    """
    r = random.Random(seed)
    draw = lambda letters, low, high: "".join(r.choices(letters, k=r.randint(low, high)))
    hexed = lambda low, high: r.choice([str, str.upper])(draw("0123456789abcdef", low, high))
    mixed = lambda: draw(string.ascii_letters + string.digits, 20, 64)
    word = lambda: draw("aeiou" + "nrstlh", 2, 9)
    named = lambda: "_".join(r.choices(["your", "token", "here", "example", "api", "key", "value", "user", "config", "2024", "test1", "data"], k=4)) + "1"
    keys = ["token", "api_key", "secret", "password", "access_key", "auth_token", "client_secret", "private_key", "credential"]
    sums = ["sha256", "md5", "commit", "checksum", "digest", "revision", "build", "hash"]

    camel = lambda: "".join(r.choice(["get", "user", "name", "from", "data", "file", "test", "value", "query", "list", "page"]).title() for _ in range(r.randint(4, 7))) + str(r.randint(1, 99))
    base64 = string.ascii_letters + string.digits + "+/"

    def bare() -> str:
        """A credential that stands for itself, without a name."""
        prefix = r.choice(["", "", "", "ghp_", "sk_live_", "AKIA", "xoxb-", "AIza", "eyJ"])
        return prefix + r.choice([lambda: draw(base64, 24, 64) + r.choice(["", "=", "=="]), mixed, mixed, lambda: hexed(32, 64)])()

    def chosen() -> str:
        """A password as people choose them: words with digits or signs, or a short random string."""
        words = lambda: r.choice([str, str.title])(word() + r.choice(["", word()]))
        made = r.choice([lambda: words() + draw("0123456789", 1, 4) + r.choice(["", "!", "#", words()]), lambda: draw(string.ascii_letters + string.digits + "!#$%&*@^", 8, 15)])()
        return made + draw("0123456789", 6 - len(made), 6) if len(made) < 6 else made

    plain = lambda: r.choice([word() + word(), word() + "-" + word(), "required", "string", "optional", "undefined", "None", "changed", "process.env.TOKEN", "config.password", "your_password", "getToken", "********"])

    def line() -> tuple[str, str, str, int]:
        lead = " ".join(word() for _ in range(r.randint(0, 5)))
        quote = r.choice(['"', '"', "'", ""])
        sign = r.choice([" = ", "=", ": ", ":"])
        form = r.random()
        if r.random() < 0.25:
            label = r.choice([0, 1])
            before, value, after = f"{r.choice(keys)}{sign}{quote}", chosen() if label else plain(), quote
        elif form < 0.15:
            quote = r.choice([quote, ""])
            before, value, after, label = r.choice(["", "", "with ", "use ", "Bearer "]) + quote, bare(), quote, 1
        elif form < 0.5:
            before, value, after, label = f"{r.choice(keys)}{sign}{quote}", r.choice([lambda: hexed(32, 64), lambda: hexed(40, 40), mixed])(), quote, 1
        elif form < 0.62:
            before, value, after, label = f"{r.choice(sums)}{r.choice([sign, ' '])}{quote}", r.choice([hexed(32, 32), hexed(40, 40), hexed(64, 64)]), quote, 0
        elif form < 0.7:
            before, value, after, label = f"{r.choice(keys)}{sign}{quote}", named(), quote, 0
        elif form < 0.8:
            before, value, after, label = r.choice(["", "card ", "order ", "phone "]), draw("0123456789", 16, 20), "", 0
        elif form < 0.84:
            before, value, after, label = r.choice(["", "call ", "x = ", "base64,"]), camel(), r.choice(["", "("]), 0
            if before == "base64,":
                value = draw(base64, 200, 900)
        elif form < 0.92:
            before, value, after, label = r.choice(["see ", "https://", "in /"]), "/".join(r.choice(["usr", "lib", "docs", word(), word() + "2", "v1"]) for _ in range(5)) + r.choice([".html", ".py", ""]), "", 0
        else:
            before, value, after, label = r.choice(["id ", "uuid: ", "request "]), r.choice([str(uuid.UUID(int=r.getrandbits(128))), f"{word()}.{word()}.{r.randint(10, 99)}.{word()}{word()}"]), "", 0
        before = f"{lead} {before}"
        return (before.upper() if r.random() < 0.1 else before), value, f"{after} {word()}", label

    def findings() -> Iterator[tuple[str, str, str, int]]:
        for before, value, after, label in (line() for _ in range(n)):
            text, start, end = before + value + after, len(before), len(before) + len(value)
            for first, last in candidates(text):
                yield text[:first], text[first:last], text[last:], int(label and first < end and last > start)

    return spark.createDataFrame(list(findings()), "before string, value string, after string, label int")


Tree = tuple  # (feature, threshold, left, right) or (vote,)


def _parse(lines: Iterator[str]) -> Tree:
    line = next(lines).strip()
    if line.startswith("Predict"):
        return (float(line.split(":")[1]),)
    feature, threshold = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    left = _parse(lines)
    next(lines)
    return int(feature), float(threshold), left, _parse(lines)


def fit_forest(findings: DataFrame, trees: int = 40, depth: int = 8, seed: int = 7) -> list[Tree]:
    """Train a forest on at most ``TRAINING_ROWS`` labelled findings; returns its trees.

    Rows with a null or empty value or a null label are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [features(x["before"] or "", x["value"], x["after"] or "") for x in batch.to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64())), batch["label"].cast(pa.float64())], ["x", "label"])

    usable = findings.filter("value <> '' and label is not null").select("before", "value", "after", "label").limit(TRAINING_ROWS)
    rows = usable.mapInArrow(run, "x array<double>, label double").select(array_to_vector("x").alias("features"), "label")
    model = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed).fit(rows)
    grown, tree = [], []
    for line in [*model.toDebugString.splitlines()[1:], "  Tree end"]:
        if line.strip().startswith("Tree"):
            grown += [_parse(iter(tree))] if tree else []
            tree = []
        elif line.strip():
            tree.append(line)
    return grown


def _votes(tree: Tree, rows: np.ndarray) -> np.ndarray:
    if len(tree) == 1:
        return np.full(len(rows), tree[0])
    left = rows[:, tree[0]] <= tree[1]
    out = np.empty(len(rows))
    out[left], out[~left] = _votes(tree[2], rows[left]), _votes(tree[3], rows[~left])
    return out


def probability(forest: list[Tree], rows: list[list[float]]) -> np.ndarray:
    """Share of trees that call each candidate a secret."""
    table = np.array(rows, float)
    return np.mean([_votes(tree, table) for tree in forest], axis=0)


def scan_secrets(docs: DataFrame, forest: list[Tree], threshold: float = 0.5, text: str = "text") -> DataFrame:
    """Find secrets in whole texts and mask them.

    Keeps all rows and columns, with secrets in ``text`` replaced by a mask, and
    adds ``n_candidates`` and ``secrets`` (``start`` and ``end`` in the input text,
    and ``score``), in place of columns of these names.  Null and empty texts
    have none and stay as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(forest)
    added = "n_candidates long, secrets array<struct<start: long, end: long, score: double>>"
    base = docs.drop("n_candidates", "secrets")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch[text].to_pylist()
            found = [(i, a, b) for i, t in enumerate(texts) if t for a, b in candidates(t)]
            rows = [features(texts[i][max(0, a - _CONTEXT) : a], texts[i][a:b], texts[i][b : b + 1]) for i, a, b in found]
            scores = probability(shared.value, rows) if rows else ()
            counts, secrets = np.zeros(len(texts), np.int64), [[] for _ in texts]
            for (i, a, b), score in zip(found, scores):
                counts[i] += 1
                if score >= threshold:
                    secrets[i].append({"start": a, "end": b, "score": float(score)})
            for i, spans in enumerate(secrets):
                for span in reversed(spans):
                    texts[i] = texts[i][: span["start"]] + MASK + texts[i][span["end"] :]
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))
            columns = [pa.array(texts, pa.string()) if name == text else batch[name] for name in batch.schema.names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts), pa.array(secrets, kind)], [*batch.schema.names, "n_candidates", "secrets"])

    from pyspark.sql.types import StructType

    schema = StructType(list(base.schema.fields) + list(StructType.fromDDL(added).fields))
    return base.mapInArrow(run, schema)

import os

import pytest
from pyspark.sql import functions as F

from rankfactor.sources import (
    factor_model,
    parse_factor_lines,
)


def lines(spark, texts, path="p"):
    return spark.createDataFrame([(path, i + 1, t) for i, t in enumerate(texts)], "path string, line_no long, line string")


def test_factor_lines(spark):
    good = ["(9007199254740993,0.5,5.0E-4)", " (-1,0.0,1) "]
    bad = ["(1,0.5)", "(1,0.5,0.5,0.5)", "1,0.5,0.5", "(1,0.5,0.5", ""]
    parsed = parse_factor_lines(lines(spark, good + bad), k=2).collect()
    ok = {r.id: list(r.features) for r in parsed if r.well_formed}
    assert ok == {9007199254740993: [0.5, 0.0005], -1: [0.0, 1.0]}
    assert sum(not r.well_formed for r in parsed) == len(bad)


def test_factor_model_latest_line_wins(spark):
    w = spark.createDataFrame([("a", 1, "(1,0.1)"), ("b", 1, "(1,0.2)"), ("b", 2, "(1,0.2)")], "path string, line_no long, line string")
    h = spark.createDataFrame([("h", 1, "(-1,0.3)")], "path string, line_no long, line string")
    got = {r.id: (r.side, list(r.features)) for r in factor_model(w, h, k=1).collect()}
    assert got == {1: ("W", [0.2]), -1: ("H", [0.3])}


def text_in_file_order(folder):
    out = []
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-"):
            with open(os.path.join(folder, name)) as fh:
                out.extend(line.rstrip("\n") for line in fh)
    return out


def test_line_patterns_end_at_the_very_end(spark):
    from pyspark.sql import functions as F

    from rankfactor.functions import text

    for end in ("\u0085", " ", " "):
        row = spark.range(1).select(F.lit(f"1 2{end}").rlike(text.LINK_LINE), F.lit(f"1 -2 0.5{end}").rlike(text.RATING_LINE), F.lit(f"(1,0.5){end}").rlike(text.factor_line_pattern(1)))
        assert tuple(row.first()) == (False, False, False)

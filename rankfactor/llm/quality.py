"""Quality rules: plain limits, then robust multivariate outliers per language and source.

Each text gives a vector of statistics.  For every language and source the
minimum covariance determinant (MCD) estimate finds the centre and spread of
the most concentrated half of its documents, which outliers cannot pull.
Documents whose robust Mahalanobis distance from that centre is too large are
rejected.  All steps are DataFrame expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankfactor.llm.blocks import written
from rankfactor.llm.tables import group_key, with_groups, words_of

SYMBOLS = r"[#*$%&|<>]"
REPEAT_WINDOW = 8


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Number of words in windows of ``REPEAT_WINDOW`` words that occur twice or more in the text."""
    w = REPEAT_WINDOW

    def hashes(codes: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(codes) - (w - 1)), lambda i: F.xxhash64(F.slice(codes, i, w)))

    def repeats(found: Column) -> Column:
        placed = F.array_sort(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = _let(placed, lambda s: F.filter(s, lambda x, i: F.get(s, i - 1)["h"].eqNullSafe(x["h"]) | F.get(s, i + 1)["h"].eqNullSafe(x["h"])))
        starts = F.array_sort(F.transform(twice, lambda x: x["i"]))
        # A window adds the words before the next one starts.
        added = _let(starts, lambda p: F.transform(p, lambda x, i: F.least(F.coalesce(F.get(p, i + 1) - x, F.lit(w)), F.lit(w))))
        return F.aggregate(added, F.lit(0).cast("long"), lambda a, x: a + x)

    def count(found: Column) -> Column:
        return F.when(F.size(F.array_distinct(found)) == F.size(found), F.lit(0).cast("long")).otherwise(repeats(found))

    codes = F.transform(words, lambda x: F.xxhash64(x))
    return F.when(F.size(words) <= w, F.lit(0).cast("long")).otherwise(_let(_let(codes, hashes), count))


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words`` and ``base_failed``.

    A null text has no words.  Texts under 20 words, and those where more
    than 30% of the words are in repeated windows, fail the plain limits.
    Columns of ``docs`` that bear the new names are replaced.
    """
    docs = docs.drop("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    plain = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(plain, "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.withColumn("_words", words_of(text))
    counted = split.select(
        *docs.columns,
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count(plain, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("_words")).alias("n_repeat_words"),
    )
    return counted.withColumn("base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")))


# Statistics that are compared between documents, each divided by the smallest
# difference that counts.  Mean word length leans on 30 words of 5 characters,
# so that short texts do not stand out by chance.
def _vector() -> list[Column]:
    n = F.greatest(F.col("n_words"), F.lit(1))
    return [
        F.log(n) / 0.3,
        (F.col("word_chars") + 150) / (F.col("n_words") + 30) / 0.1,
        F.sqrt(F.col("n_symbols") / F.greatest(F.col("word_chars"), F.lit(1))) / 0.05,
        F.sqrt(F.col("n_dup_lines") / n) / 0.1,
        F.sqrt(F.col("n_repeat_words") / n) / 0.2,
    ]


DIMENSIONS = 5
# Covariance of the central half of a normal sample in five dimensions, turned into that of the whole.
HALF_FACTOR = 1.91
# Squared distance that one in a million normal vectors of five dimensions exceeds.
DISTANCE_LIMIT = 37.3
# Groups with fewer documents are pooled by language, then all together.
LEAST_GROUP = 50
CONCENTRATION_STEPS = 4


def _inverse(matrix: Column) -> Column:
    """Inverse and log determinant of a positive definite matrix (row by row in one array), by sweeping."""
    p = DIMENSIONS

    def sweep(state: Column, k: Column) -> Column:
        m = state["m"]
        pivot = F.get(m, k * (p + 1))

        def cell(x: Column, e: Column) -> Column:
            i, j = F.floor(e / p).cast("int"), e % p
            outside = x - F.get(m, i * p + k) * F.get(m, k * p + j) / pivot
            return F.when((i == k) & (j == k), -1.0 / pivot).when((i == k) | (j == k), x / pivot).otherwise(outside)

        return F.struct(F.transform(m, cell).alias("m"), (state["d"] + F.log(pivot)).alias("d"))

    start = F.struct(matrix.alias("m"), F.lit(0.0).alias("d"))
    return F.aggregate(F.array(*[F.lit(k) for k in range(p)]), start, sweep, lambda s: F.struct(F.transform(s["m"], lambda x: -x).alias("inverse"), s["d"].alias("log_det")))


def _square(entry) -> Column:
    """A full matrix as an array from ``entry(i, j)`` for i <= j."""
    return F.array(*[entry(min(i, j), max(i, j)) for i in range(DIMENSIONS) for j in range(DIMENSIONS)])


def _with_shape(fits: DataFrame) -> DataFrame:
    """Add the inverse spread to centres and raw covariances; one unit of each statistic is the least spread."""
    spread = F.transform("covariance", lambda x, e: x * HALF_FACTOR + F.when(e % (DIMENSIONS + 1) == 0, 1.0).otherwise(0.0))
    return fits.withColumn("shape", _inverse(spread)).drop("covariance")


def squared_distance(vector: list[Column], centre: Column, inverse: Column) -> Column:
    """Squared Mahalanobis distance of a vector from a centre."""
    off = F.array(*[v - centre[i] for i, v in enumerate(vector)])
    return _let(off, lambda z: reduce(lambda a, b: a + b, [inverse[i * DIMENSIONS + j] * z[i] * z[j] for i in range(DIMENSIONS) for j in range(DIMENSIONS)]))


def _cells(statistics: DataFrame, lang: str, source: str) -> DataFrame:
    """Which estimate judges each language and source: its own, its language's pool, or the pool of all others."""
    counts = statistics.filter(~F.col("base_failed")).groupBy(lang, source).agg(F.count(F.lit(1)).alias("_n"))
    small = F.col("_n") < LEAST_GROUP
    pools = counts.filter(small).groupBy(lang).agg(F.sum("_n").alias("_pool")).withColumnRenamed(lang, "_lang")
    joined = counts.join(pools, F.col(lang).eqNullSafe(F.col("_lang")), "left")
    cell = F.when(~small, group_key(lang, source)).when(F.col("_pool") >= LEAST_GROUP, group_key(lang)).otherwise("")
    return joined.select(group_key(lang, source).alias("_key"), cell.alias("_cell"))


def fit_quality(statistics: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """MCD estimates from a stored table of :func:`text_statistics`.

    Two starts (quartiles alone, and with the correlation of squashed
    values) are improved by concentration steps: each takes the closest half
    of a group's documents and estimates centre and covariance anew.  The start
    that ends with the smaller determinant wins.  Returns a stored table with
    ``_key`` (language and source), ``centre`` and ``shape``.  Groups that are
    too small even when pooled have no row.
    """
    cells = written(_cells(statistics, lang, source), "quality-cells")
    names = [f"_x{i}" for i in range(DIMENSIONS)]
    sound = statistics.filter(~F.col("base_failed")).select(group_key(lang, source).alias("_key"), *[v.alias(n) for v, n in zip(_vector(), names)])
    rows = written(with_groups(sound, cells, "_key").select("_cell", *names), "quality-vectors")
    x = [F.col(n) for n in names]

    quartiles = [F.percentile_approx(v, [0.25, 0.5, 0.75], 10000) for v in x]
    middle = rows.groupBy("_cell").agg(F.count(F.lit(1)).alias("_n"), *[q.alias(f"_q{i}") for i, q in enumerate(quartiles)]).filter(F.col("_n") >= LEAST_GROUP)
    centre = F.array(*[F.col(f"_q{i}")[1].cast("double") for i in range(DIMENSIONS)])
    scale = F.array(*[(F.col(f"_q{i}")[2] - F.col(f"_q{i}")[0]) / 1.349 for i in range(DIMENSIONS)])
    middle = written(middle.select("_cell", centre.alias("centre"), scale.alias("scale")), "quality-quartiles")
    squashed = [F.tanh((v - F.col("centre")[i]) / F.greatest(F.col("scale")[i], F.lit(1e-6))) for i, v in enumerate(x)]
    related = with_groups(rows, middle, "_cell").filter(F.col("centre").isNotNull()).groupBy("_cell").agg(_square(lambda i, j: F.covar_pop(squashed[i], squashed[j])).alias("_r"))
    diagonal = _square(lambda i, j: F.col("scale")[i] * F.col("scale")[j] if i == j else F.lit(0.0))
    crossed = _square(lambda i, j: F.col("_r")[i * DIMENSIONS + j] * F.col("scale")[i] * F.col("scale")[j])
    starts = middle.join(related, "_cell").withColumn("covariance", F.explode(F.array(diagonal, crossed)))
    fits = written(_with_shape(starts.select("_cell", F.monotonically_increasing_id().alias("_start"), "centre", "covariance")), "quality-start")

    for _ in range(CONCENTRATION_STEPS):
        tried = fits.groupBy("_cell").agg(F.collect_list(F.struct("_start", "centre", "shape")).alias("_fits"))  # two a group
        far = with_groups(rows, written(tried, "quality-tried"), "_cell").select("_cell", *names, F.explode("_fits").alias("_fit"))
        far = far.select("_cell", "_fit._start", *names, squared_distance(x, F.col("_fit.centre"), F.col("_fit.shape.inverse")).alias("_d"))
        half = written(far.groupBy("_start").agg(F.percentile_approx("_d", 0.5, 10000).alias("_half")), "quality-half")
        near = with_groups(far, half, "_start").filter(F.col("_d") <= F.col("_half"))
        moments = near.groupBy("_cell", "_start").agg(F.array(*[F.avg(v) for v in x]).alias("centre"), _square(lambda i, j: F.covar_pop(x[i], x[j])).alias("covariance"))
        fits = written(_with_shape(moments), "quality-step")
    best = fits.groupBy("_cell").agg(F.min_by(F.struct("centre", "shape"), F.struct(F.col("shape.log_det"), F.col("_start"))).alias("_best"))
    return written(cells.join(best, "_cell").select("_key", "_best.centre", "_best.shape"), "quality-fits")


def judge_quality(statistics: DataFrame, fits: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """Add ``distance`` (squared, null without an estimate) and ``kept`` to rows with text statistics."""
    judged = with_groups(statistics.withColumn("_key", group_key(lang, source)), fits, "_key")
    judged = judged.withColumn("distance", squared_distance(_vector(), F.col("centre"), F.col("shape.inverse")))
    kept = ~F.col("base_failed") & (F.coalesce(F.col("distance"), F.lit(0.0)) <= DISTANCE_LIMIT)
    return judged.withColumn("kept", kept).drop("_key", "centre", "shape")

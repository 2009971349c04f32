"""Filter interaction audit: what each filter removes, in every order the filters can run in.

Each filter has a stored table with the ids of the documents that fail it.
What a filter finds depends only on the *set* of filters that ran before it,
so 32 sets serve all 120 orders of five filters.  Anti-joins with the id
tables leave the survivors of every such set; semi-joins of these survivors
with a filter's table give what it removes next, and the labels lost with it.

All tables are bucketed by id, so after the first write no join moves a row.
Documents that fail nothing survive every set; they are only counted.
"""

from __future__ import annotations

from functools import reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankfactor.llm.blocks import written
from rankfactor.llm.tables import words_of
from rankfactor.session import default_partitions, store


def _first_then(before: Column, letter: Column) -> Column:
    """Key of a removal: the set of filters that ran before, then the filter itself."""
    return F.concat_ws(">", before, letter)


def audit_filters(docs: DataFrame, failing: dict[str, DataFrame], key: str = "id", part: str = "part", labels: tuple[str, ...] = ("good", "toxic")) -> DataFrame:
    """Count per part, filter order and step what survives, what goes and why.

    ``docs`` has one row per document with a unique non-null ``key``, the ``part`` it is counted in
    and a boolean for each of ``labels``.  ``failing`` maps one-letter names, in
    alphabetical order, to tables with the ``key`` of each document that fails
    the filter.  Every part gets a row for each step of each order, zeros
    included: ``kept`` after the step, ``removed`` by it, ``redundant`` (failing
    its filter but removed earlier), ``unique_fails`` (failing no other filter),
    ``<label>_lost`` and ``shapley`` (removed by its filter in all orders
    together).  An empty table gives no row.  Sets double with each filter.
    """
    spark = docs.sparkSession
    n = default_partitions(spark)

    def by_key(df: DataFrame, name: str):
        return store(df.repartition(n, key), name, bucket_by=key, buckets=n)

    stored = {letter: by_key(t.select(key).distinct(), f"fails_{letter}") for letter, t in failing.items()}
    rows = by_key(docs.select(key, part, *labels), "audited")
    ids = {letter: t.df for letter, t in stored.items()}
    clean = reduce(lambda left, t: left.join(t, key, "left_anti"), ids.values(), rows.df).groupBy(part).agg(F.count(F.lit(1)).alias("_clean"))

    # Each join doubles the rows: once the filter does not run, once it runs and failing documents go.
    left = rows.df.join(reduce(DataFrame.union, ids.values()), key, "left_semi").withColumn("_ran", F.lit(""))
    for letter, t in ids.items():
        both = left.withColumn("_runs", F.explode(F.array(F.lit(False), F.lit(True))))
        left = both.join(t.withColumnRenamed(key, "_failing"), (F.col(key) == F.col("_failing")) & F.col("_runs"), "left_anti")
        left = left.withColumn("_ran", F.when(F.col("_runs"), F.concat("_ran", F.lit(letter))).otherwise(F.col("_ran"))).drop("_runs")
    survivors = store(left, "survivors", bucket_by=key, buckets=n)

    lost = [F.count_if(label).alias(label) for label in labels]
    removed = reduce(DataFrame.union, [
        survivors.df.filter(~F.col("_ran").contains(letter)).join(t, key, "left_semi")
        .groupBy(part, "_ran").agg(F.count(F.lit(1)).alias("n"), *lost).withColumn("_filter", F.lit(letter))
        for letter, t in ids.items()
    ])
    # The number of orders in which just these filters ran before.
    orders = F.factorial(F.length("_ran")) * F.factorial(F.lit(len(ids) - 1) - F.length("_ran"))
    removals = written(removed.withColumn("_orders", orders), "removals")
    kept = written(survivors.df.groupBy(part, "_ran").agg(F.count(F.lit(1)).alias("n")), "kept")
    parts = written(rows.df.groupBy(part).agg(F.count(F.lit(1)).alias("_all")).join(clean, part, "left"), "parts")
    for t in (*stored.values(), rows, survivors):
        t.drop()
    return _by_order(parts, kept, removals, "".join(ids), part, labels)


def _by_order(parts: DataFrame, kept: DataFrame, removals: DataFrame, letters: str, part: str, labels: tuple[str, ...]) -> DataFrame:
    """Look up the figures of each step of each order; a part has at most one entry for each set and filter."""
    entry = F.struct(_first_then(F.col("_ran"), F.col("_filter")), F.struct("n", *labels))
    found = removals.groupBy(part).agg(F.map_from_entries(F.collect_list(entry)).alias("_removed"))
    left = kept.groupBy(part).agg(F.map_from_entries(F.collect_list(F.struct("_ran", "n"))).alias("_kept"))
    shares = removals.groupBy(part, "_filter").agg(F.sum(F.col("n") * F.col("_orders")).alias("_share"))
    shares = shares.groupBy(part).agg(F.map_from_entries(F.collect_list(F.struct("_filter", "_share"))).alias("_shares"))
    whole = parts.join(found, part, "left").join(left, part, "left").join(shares, part, "left")

    def count(value: Column) -> Column:
        return F.coalesce(value, F.lit(0)).cast("long")

    def ran(letters_before: Column) -> Column:
        return F.array_join(F.array_sort(F.split(letters_before, "")), "")

    every = F.explode(F.array(*[F.lit("".join(p)) for p in permutations(letters)]))
    steps = whole.select("*", every.alias("filter_order")).select("*", F.explode(F.sequence(F.lit(1), F.lit(len(letters)))).alias("step"))
    letter = F.substr("filter_order", F.col("step"), F.lit(1))
    steps = steps.withColumn("_filter", letter).withColumn("_before", ran(F.substr("filter_order", F.lit(1), F.col("step") - 1)))
    steps = steps.withColumn("_after", ran(F.substr("filter_order", F.lit(1), F.col("step"))))

    def removal(before: Column) -> Column:
        return F.try_element_at("_removed", _first_then(before, F.col("_filter")))

    here, alone = removal(F.col("_before")), removal(F.lit(""))
    others = F.replace(F.lit(letters), F.col("_filter"), F.lit(""))
    return steps.select(
        part, "filter_order", "step",
        (count(F.col("_clean")) + count(F.try_element_at("_kept", F.col("_after")))).alias("kept"),
        count(here["n"]).alias("removed"),
        (count(alone["n"]) - count(here["n"])).alias("redundant"),
        count(removal(others)["n"]).alias("unique_fails"),
        *[count(here[label]).alias(f"{label}_lost") for label in labels],
        count(F.try_element_at("_shares", F.col("_filter"))).alias("shapley"),
    )


def text_filters(text: Column) -> dict[str, Column]:
    """Whether a text fails each of four filters: short, repetitive, many capitals, markup signs."""
    words = F.size("_words")
    return {
        "A": words < 50,
        "B": 100 * F.size(F.array_distinct("_words")) < 65 * words,
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 5 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def audit_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Audit four text filters and one for copies over ``docs (doc_id, text, source)``.

    ``E`` fails texts that a smaller ``doc_id`` has as well; a document without an
    id never fails it.  A null text is empty, a null source the part ``""``.
    ``labels (doc_id, quality, toxic)`` names good and toxic documents; where an id
    has several labels, any of them counts.  Repeated rows count each.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    read = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), text.alias("text"))
    split = read.withColumn("_words", words_of("text"))
    fails = text_filters(F.col("text"))
    judged = written(split.select(
        F.monotonically_increasing_id().alias("id"), "doc_id", "part", F.unhex(F.sha2("text", 256)).alias("_content"), *[fail.alias(name) for name, fail in fails.items()]
    ), "judged")
    first = judged.groupBy("_content").agg(F.min("doc_id").alias("doc_id")).select("doc_id")
    failing = {name: judged.filter(name).select("id") for name in fails}
    failing["E"] = judged.filter("doc_id is not null").join(first, "doc_id", "left_anti").select("id")
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    marked = judged.select("id", "doc_id", "part").join(marks, "doc_id", "left").fillna(False, ["good", "toxic"])
    return audit_filters(marked, failing)

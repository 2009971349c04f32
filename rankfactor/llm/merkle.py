"""Merkle manifest of a dataset: one digest for all rows, and a proof for each of them.

Leaves stand in the order of their ids within each group, and the groups in
the order of their names.  Finding a leaf's place needs no sort of the rows:
the ids of a group form a bitmap of 64-bit words, of which only those with an
id are kept, and a directory counts the ids before each word.  The place of an
id is that count and the ones before its bit.

Each level then gathers the nodes of a parent into an array by slot and hashes
it.  On the way down again a node hands its children the digests beside them,
so each leaf ends up with its whole proof.  Everything is joined and grouped by
place; no task sees more than 16 nodes of a group together.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankfactor.llm.blocks import written
from rankfactor.llm.tables import group_key, running_sum, with_groups

FAN_OUT = 16


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of some texts, one after the other."""
    return F.sha2(F.concat(*parts), 256)


def field(value: Column | str) -> Column:
    """A value with its length in bytes in front, so that neighbouring fields cannot run together; ``-`` if null."""
    text = (F.col(value) if isinstance(value, str) else value).cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def _shifted(bits: int, id_: str) -> Column:
    """``bits`` moved up by the place of an id in its word."""
    return F.call_function("shiftleft", F.lit(bits).cast("long"), F.col(id_).bitwiseAND(F.lit(63)).cast("int"))


def bitmap_index(ids: DataFrame, group: str, id_: str) -> DataFrame:
    """``(group, _word, _bits, _before, _n)``: the words of each group's bitmap, the ids before each word and in the group.

    Words of one group merge before they are shuffled, and repeated ids count once.
    """
    words = ids.groupBy(group, F.shiftright(id_, 6).alias("_word")).agg(F.bit_or(_shifted(1, id_)).alias("_bits"))
    counted = running_sum(words.withColumn("_ones", F.bit_count("_bits").cast("long")), "_ones", [group, "_word"], "_upto")
    groups = counted.groupBy(group).agg(F.sum("_ones").alias("_n"), F.min(F.col("_upto") - F.col("_ones")).alias("_start"))
    placed = with_groups(counted, written(groups, "bitmap-groups"), group)
    return placed.select(group, "_word", "_bits", (F.col("_upto") - F.col("_ones") - F.col("_start")).alias("_before"), "_n")


def with_place(rows: DataFrame, index: DataFrame, group: str, id_: str) -> DataFrame:
    """Add ``_at``, how many ids of the group are smaller, and ``_n``, how many there are."""
    lower = F.bitwise_not(_shifted(-1, id_))
    found = rows.withColumn("_word", F.shiftright(id_, 6)).join(index.hint("shuffle_hash"), [group, "_word"])
    return found.select(*rows.columns, (F.col("_before") + F.bit_count(F.col("_bits").bitwiseAND(lower))).alias("_at"), "_n")


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """All levels of each group's tree, leaves first.

    ``leaves`` is a stored table ``(_key, _at, _n, digest, item)``.  A node has
    the same columns and the array of its ``kids``; the node of a group that is
    alone on its level (``_n`` = 1) is the group's root.
    """
    levels, widest = [leaves], leaves.agg(F.max("_n")).first()[0] or 0
    while widest > 1:
        kid = F.struct((F.col("_at") % FAN_OUT).alias("slot"), *[c for c in ("digest", "item") if c in levels[-1].columns])
        slots = levels[-1].filter("_n > 1").groupBy("_key", F.expr(f"_at div {FAN_OUT}").alias("_at")).agg(
            F.ceil(F.max("_n") / FAN_OUT).alias("_n"), F.array_sort(F.collect_list(kid)).alias("kids")
        )
        levels.append(written(slots.withColumn("digest", digest(F.array_join("kids.digest", ""))), "merkle-level"))
        widest = -(-widest // FAN_OUT)
    return levels


def _roots(levels: list[DataFrame]) -> DataFrame:
    """``(_key, digest)`` of each group's root."""
    return reduce(DataFrame.union, [level.filter("_n = 1").select("_key", "digest") for level in levels])


def _with_paths(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """``(item, digest, path, root)`` of every leaf.

    ``above (_key, path, root)`` is what lies over each group's root.  A path holds
    the digests to the ``left`` and ``right`` of a node and of each node over it.
    """

    def finished(level: DataFrame, *columns: str) -> DataFrame:
        return level.filter("_n = 1").join(above, "_key").select(*columns, "path", "root")

    place = ("_key", "_at")
    paths = finished(levels[-1], *(place if len(levels) > 1 else ("item", "digest")))
    for depth in range(len(levels) - 1, 0, -1):
        kids = levels[depth].select(*place, "kids").join(paths, list(place)).select("*", F.posexplode("kids").alias("_slot", "_kid"))
        beside = F.struct(
            F.array_join(F.slice("kids.digest", F.lit(1), F.col("_slot")), "").alias("left"),
            F.array_join(F.slice("kids.digest", F.col("_slot") + 2, F.lit(FAN_OUT)), "").alias("right"),
        )
        path = F.concat(F.array(beside), F.col("path")).alias("path")
        if depth > 1:
            below = kids.select("_key", (F.col("_at") * FAN_OUT + F.col("_slot")).alias("_at"), path, "root")
            paths = below.union(finished(levels[depth - 1], *place))
        else:
            below = kids.select("_kid.item", "_kid.digest", path, "root")
            paths = below.union(finished(levels[0], "item", "digest"))
    return paths


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the digests beside its path lead to."""
    return F.aggregate(path, leaf, lambda node, beside: digest(beside["left"], node, beside["right"]))


def build_manifest(rows: DataFrame, id_: str = "doc_id", group: str = "source", leaf: str = "leaf", extra: tuple[str, ...] = ()) -> DataFrame:
    """Return ``id_``, ``leaf``, ``subroot`` (its group's), ``root``, ``path`` and the columns ``extra`` of each row.

    ``rows`` has an integer ``id_`` and a digest ``leaf``; a null group is a group
    and comes first.  An id has one leaf in its group: copies of a row share it,
    and among different rows with one id the smallest ``leaf`` stands.  The others,
    and rows without an id, have no ``path``; their group's ``subroot`` may be null.
    """
    same = [F.col(id_).alias("id"), F.col(leaf).alias("digest"), F.struct(*extra, F.lit(0)).alias("extra")]
    variants = written(rows.groupBy(group_key(group).alias("_key"), *same).agg(F.count(F.lit(1)).alias("copies")), "merkle-rows")
    leaves = variants.filter("id is not null").groupBy("_key", "id").agg(F.min(F.struct("digest", "extra", "copies")).alias("_first"))
    leaves = written(leaves.select("_key", "id", "_first.digest", F.struct("id", "_first.extra", "_first.copies").alias("item")), "merkle-leaves")
    placed = with_place(leaves, bitmap_index(leaves, "_key", "id"), "_key", "id")
    levels = _levels(written(placed.select("_key", "_at", "_n", "digest", "item"), "merkle-places"))

    subroots = running_sum(_roots(levels).withColumn("_one", F.lit(1).cast("long")), "_one", ["_key"], "_place")
    n = subroots.count()
    top = _levels(written(subroots.select(F.lit("").alias("_key"), (F.col("_place") - 1).alias("_at"), F.lit(n).cast("long").alias("_n"), "digest", F.col("_key").alias("item")), "merkle-groups"))
    root = (_roots(top).first() or {"digest": None})["digest"]
    nothing = F.array().cast("array<struct<left: string, right: string>>")
    over = _with_paths(top, top[-1].select("_key", nothing.alias("path"), F.lit("").alias("root")).limit(1))
    above = written(over.select(F.col("item").alias("_key"), "path", F.col("digest").alias("root")), "merkle-above")
    found = _with_paths(levels, above).select("item.*", "digest", F.col("root").alias("subroot"), "path")

    if variants.count() > leaves.count():  # rows that share an id with another row, or have none
        others = variants.join(leaves.select("_key", "id", F.col("digest").alias("_digest"), F.col("item.extra").alias("_extra")), ["_key", "id"], "left")
        others = others.filter(~(F.col("digest").eqNullSafe(F.col("_digest")) & F.col("extra").eqNullSafe(F.col("_extra"))))
        strays = with_groups(others, above.select("_key", F.col("root").alias("subroot")), "_key")
        found = found.unionByName(strays.withColumn("path", F.lit(None)).select(*found.columns))
    each = found.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))))
    return each.select(F.col("id").alias(id_), F.col("digest").alias(leaf), "subroot", F.lit(root).cast("string").alias("root"), "path", *[f"extra.{c}" for c in extra])

"""A Merkle manifest of a dataset: one digest for all rows, and a short proof for every single row.

Rows become leaves, and every ``FANOUT`` consecutive nodes of a source get a parent, up to
the source's root; the roots of all sources get parents in the same way. Whoever holds a row,
its proof and the dataset's root can tell whether the row is unchanged, without the other rows.

Parents are made by a slot pivot: conditional aggregates spread the children of one parent
into ``FANOUT`` columns. Their concatenation is what the parent hashes; without the own column
it is what the proof keeps. ``LEVELS`` levels at a time are pivoted inside blocks of consecutive
leaves, which one shuffle brings together, so a source of any size is spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from debtcast.llm.ordering import numbered
from debtcast.llm.storage import stored

FANOUT = 3
#: Levels of the tree that are built per shuffle; a block then holds at most 729 nodes.
LEVELS = 6
BLOCK = FANOUT**LEVELS


def record_digest(*fields: Column) -> Column:
    """SHA-256 of a row's fields, each as its length in bytes, a colon and its value, or a dash for null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded_root(digest: Column, siblings: Column) -> Column:
    """The root that a row's digest leads to with the siblings of its proof."""
    return F.aggregate(siblings, digest, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def proof_digest(siblings: Column) -> Column:
    """SHA-256 of all siblings of a proof, from the leaf to the root, left to right."""
    return F.sha2(F.array_join(F.transform(siblings, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def _pivoted(nodes: DataFrame) -> DataFrame:
    """Nodes (tree, position, members, digest) with their block, its top node's digest and their siblings up to there."""
    ups = {f"_up{level}": F.floor(F.col("position") / FANOUT**level) for level in range(1, LEVELS)}
    t = nodes.withColumns({"block": F.floor(F.col("position") / BLOCK)} | ups).repartition("tree", "block").withColumn("top", F.col("digest"))
    for level in range(LEVELS):
        parent = Window.partitionBy("tree", "block", *[f"_up{up}" for up in range(LEVELS - 1, level, -1)])
        slot = F.pmod(F.floor(F.col("position") / FANOUT**level), F.lit(FANOUT))
        slots = [F.max(F.when(slot == i, F.col("top"))).over(parent) for i in range(FANOUT)]
        t = t.withColumns({f"_slot{i}": column for i, column in enumerate(slots)})
        siblings = F.struct(
            F.concat_ws("", *[F.when(slot > i, F.col(f"_slot{i}")) for i in range(FANOUT)]).alias("left"),
            F.concat_ws("", *[F.when(slot < i, F.col(f"_slot{i}")) for i in range(FANOUT)]).alias("right"),
        )
        # A tree ends where one node is left.
        grows = F.col("members") > FANOUT**level
        hashed = F.sha2(F.concat_ws("", *[F.col(f"_slot{i}") for i in range(FANOUT)]), 256)
        t = t.withColumns({f"_siblings{level}": F.when(grows, siblings), "top": F.when(grows, hashed).otherwise(F.col("top"))})
    path = F.array_compact(F.array(*[f"_siblings{level}" for level in range(LEVELS)]))
    return t.withColumn("siblings", path).drop(*ups, *[f"_slot{i}" for i in range(FANOUT)], *[f"_siblings{level}" for level in range(LEVELS)])


def _rooted(nodes: DataFrame) -> DataFrame:
    """Nodes (tree, position, members, digest) with the root of their tree and their siblings up to it."""
    low = _pivoted(nodes)
    tops = stored(low.where(F.col("position") % BLOCK == 0).select("tree", "block", "top", "members"), "tops")
    if tops.where(F.col("members") > BLOCK).isEmpty():
        return low.withColumnRenamed("top", "root").drop("block", "members")
    above = _rooted(tops.select("tree", F.col("block").alias("position"), F.ceil(F.col("members") / BLOCK).alias("members"), F.col("top").alias("digest")))
    above = above.select("tree", F.col("position").alias("block"), "root", F.col("siblings").alias("_above"))
    joined = low.drop("top").join(above, ["tree", "block"])
    return joined.withColumn("siblings", F.concat("siblings", "_above")).drop("_above", "block", "members")


def manifest(rows: DataFrame, source: Column, order: Column, digest: Column, keep: Sequence[str] = ()) -> DataFrame:
    """The proof of every row: the columns of ``keep``, leaf, subroot, root, siblings.

    ``digest`` is the row's digest, its ``leaf``; see :func:`record_digest`. The rows of one ``source`` are put in ascending ``order``, nulls
    first and ties by digest; sources follow each other by their bytes, a null source first.
    ``subroot`` is the root of the row's source and ``root`` that of the dataset. ``siblings``
    holds, from the leaf to the root, the digests ``left`` and ``right`` of the node on the way.
    Repeated rows are leaves of their own. An empty table gives no rows. Only digests and the
    columns of ``keep`` are moved, never texts.
    """
    # Trees are named by their source, and a null source comes first.
    tree = F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))
    kept = F.struct(*keep) if keep else F.lit(None)
    leaves = stored(rows.select(tree.alias("tree"), order.alias("order"), digest.alias("digest"), kept.alias("kept")), "leaves")
    trees = _rooted(numbered(leaves, "tree", ["order", "digest"]).drop("order")).withColumnRenamed("root", "subroot")
    subroots = stored(trees.groupBy("tree").agg(F.first("subroot").alias("digest")), "subroots")
    ordered = numbered(subroots.select(F.lit("all").alias("every"), F.col("tree").alias("name"), "digest"), "every", ["name"])
    tops = _rooted(ordered.withColumnRenamed("every", "tree")).select(F.col("name").alias("tree"), "root", F.col("siblings").alias("_above"))
    return trees.join(tops, "tree").select(
        *[F.col("kept")[name].alias(name) for name in keep], F.col("digest").alias("leaf"), "subroot", "root", F.concat("siblings", "_above").alias("siblings")
    )

"""Mixing sources to target weights by systematic sampling, in DataFrame operations only.

Every document of a source is expected the same number of times, its source's
target over its source's size. Laid end to end, these expectations form a line;
with one random offset per source, a document is emitted once for each whole
number that its stretch of the line crosses. Documents lie on the line by size, so
the words taken differ from the target by little more than one document.

A document's place on the line is a running count, made in three levels, so that
neither a hot source nor many documents of one size meet in one task: documents
before its size, before its part within the size, and before it within the part.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from debtcast.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Parts in which the documents of one source and size are counted.
PARTS = 1024


def word_count(text: str) -> Column:
    """Number of runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """The words each source should give: source, source_size, target.

    Sources in code point order (null last) weigh ``weights``, repeating. They divide ``share``
    times all words by weight, but none gives more than ``most`` times its size; what is left
    over goes to the others by weight. In the order of (most * size / weight) the capped
    sources come first, so the common level of the others follows from running sums.
    ``sizes`` has one row per source.
    """
    every = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*map(F.lit, map(float, weights)))
    ranked = sizes.withColumn("weight", cycle[(F.row_number().over(every) - 1) % len(weights)])
    ranked = ranked.withColumn("cap", F.lit(float(most)) * F.col("source_size"))
    fill = [F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last()]
    before = Window.orderBy(*fill).rowsBetween(Window.unboundedPreceding, -1)
    onward = Window.orderBy(*fill).rowsBetween(0, Window.unboundedFollowing)
    whole = Window.orderBy(*fill).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (share * F.sum("source_size").over(whole) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    leveled = ranked.withColumn("level", level)
    # The level of the first source that stays below its cap holds for all after it.
    free = F.first(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level")), ignorenulls=True).over(whole)
    target = F.least(F.col("cap"), F.coalesce(free, F.lit(float("inf"))) * F.col("weight"))
    return leveled.select("source", "source_size", target.alias("target"))


def mix(
    docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0, seed: int = 0,
    carried: Sequence[str] = (),
) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns are ignored. Returns one row
    per input row: doc_id, size (words; null text: 0), source_size, target (words wanted of
    the source), copies, taken (size * copies). A null source is a source of its own.
    Repeated rows each count. Texts without words take up nothing and are never taken.
    Columns named in ``carried`` are returned too; they go through two shuffles, so carry a key
    and not the texts.
    The same input and ``seed`` give the same mix, however the rows are partitioned; of rows with
    equal doc_id, text and source, any may be the one that is taken.
    """
    # The draw depends on the text too, so that rows without an id are spread like all others.
    draw = F.xxhash64(F.lit(seed), "doc_id", "text")
    sized = docs.select("doc_id", "source", word_count("text").alias("size"), draw.alias("draw"), *(F.col(c).alias(f"carried_{c}") for c in carried))
    sized = stored(sized.withColumn("part", F.pmod("draw", F.lit(PARTS)).cast("int")), "sizes")
    counts = sized.groupBy("source", "size", "part").agg(F.count("*").alias("n"))
    by_size = counts.groupBy("source", "size").agg(F.sum("n").alias("n"))
    wanted = targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)

    smaller = Window.partitionBy("source").orderBy("size").rowsBetween(Window.unboundedPreceding, -1)
    parts = Window.partitionBy("source", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    rows = Window.partitionBy("source", "size", "part").orderBy("draw", "doc_id")
    zero = F.lit(0).cast("long")
    by_size = by_size.select("source", "size", F.coalesce(F.sum("n").over(smaller), zero).alias("before_size"))
    by_part = counts.select("source", "size", "part", F.coalesce(F.sum("n").over(parts), zero).alias("before_part"))

    offset = F.pmod(F.xxhash64(F.lit(seed), F.coalesce("source", F.lit("null"))), F.lit(1 << 20)) / float(1 << 20)
    rates = wanted.select(
        F.col("source").alias("s"), "source_size", "target", offset.alias("offset"),
        F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("rate"),
    )
    before = by_part.join(
        by_size.join(rates, F.col("source").eqNullSafe(F.col("s"))).select(
            F.col("source").alias("s"), F.col("size").alias("z"), "before_size", "source_size", "target", "offset", "rate"
        ),
        F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("z")),
    ).select(
        F.col("source").alias("s"), F.col("size").alias("z"), F.col("part").alias("p"),
        (F.col("before_size") + F.col("before_part")).alias("before"), "source_size", "target", "offset", "rate",
    )
    placed = sized.withColumn("row", F.row_number().over(rows)).join(
        before, F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("z")) & (F.col("part") == F.col("p"))
    )
    place = F.col("before") + F.col("row")
    crossed = F.floor(F.col("offset") + place * F.col("rate")) - F.floor(F.col("offset") + (place - 1) * F.col("rate"))
    copies = F.when(F.col("size") > 0, crossed).otherwise(0).cast("int")
    return placed.select(
        "doc_id", "size", "source_size", "target", copies.alias("copies"), (F.col("size") * copies).cast("long").alias("taken"),
        *(F.col(f"carried_{c}").alias(c) for c in carried),
    )

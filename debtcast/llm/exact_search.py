"""Exact top-k search by inner product of integer vectors, over an impact-ordered index.

The index holds blocks of vectors, and in each block for every dimension the rows ordered by
their component. Read from one end for a positive component of the query and from the other
for a negative one, such a list has its postings by falling impact on the score.

A query goes through all lists at once, score at a time: each pass takes from every list the
segment whose impacts lie between the last bound and a lower one, and adds them up per row.
What a row can still gain is at most that bound for each list it was not yet seen in. Passes
go on until this proves for most rows that they are not among the best; the possible members
left over are scored exactly. So the result is exact, however the values are spread.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from debtcast.llm.storage import stored

#: Vectors per block of the index, at most 65,536.
BLOCK = 16_384
#: Falling bounds of the passes, as shares of the largest impact; after the last, all postings were seen.
BOUNDS = (0.09, 0.05, 0.02, 0.0)
#: Steps to which the impacts of a list are quantised.
LEVELS = 256
#: Share of a block's rows that is scored exactly rather than narrowed further.
FEW = 0.125
#: Components up to this size have sums of impacts that fit 64 bits, for up to 1,024 dimensions.
LARGEST = 2**20


@F.arrow_udf(T.BinaryType())
def impact_order(vectors: pa.Array, size: pa.Array) -> pa.Array:
    """Per dimension the rows of a block in rising order of their component, as 16-bit numbers."""
    out = []
    for flat, dims in zip(vectors, size.to_pylist()):
        rows = flat.values.to_numpy().reshape(-1, dims)
        out.append(np.argsort(rows, axis=0, kind="stable").T.astype(np.uint16).tobytes())
    return pa.array(out, pa.binary())


def index(vectors: DataFrame) -> DataFrame:
    """The stored index of ``vec_id`` and ``vector`` (whole numbers): size, block, blocks, ids, vectors, postings."""
    sizes = vectors.groupBy(F.size("vector").alias("size")).agg(F.ceil(F.count("*") / BLOCK * 1.1).cast("int").alias("blocks"))
    dealt = vectors.withColumn("size", F.size("vector")).join(sizes, "size").withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
    blocks = dealt.groupBy("size", "block").agg(F.first("blocks").alias("blocks"), F.sort_array(F.collect_list(F.struct("vec_id", "vector"))).alias("rows"))
    flat = blocks.select("size", "block", "blocks", F.col("rows.vec_id").alias("ids"), F.flatten("rows.vector").alias("vectors"))
    return stored(flat.withColumn("postings", impact_order("vectors", "size")), "impact-index")


class Block:
    """One block of the index, ready to be searched."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, postings: bytes):
        self.ids, self.rows = ids, vectors.reshape(len(ids), -1).astype(np.int64)
        dims = self.rows.shape[1]
        rising = np.frombuffer(postings, np.uint16).reshape(dims, -1).astype(np.intp)
        values = np.take_along_axis(self.rows.T, rising, axis=1)
        self.low, self.high = values[:, 0], values[:, -1]
        #: Lists by falling impact and the impacts, for negative (0) and positive (1) components of a query.
        self.postings = (rising, rising[:, ::-1].copy())
        self.impacts = (self.high[:, None] - values, (values - self.low[:, None])[:, ::-1].copy())
        #: Impacts are quantised to at most ``LEVELS`` steps; ends[sign][d, level] postings are at or above a level.
        self.step = np.maximum(1, -(-(self.high - self.low + 1) // LEVELS))
        levels = np.arange(LEVELS + 1)
        self.ends = tuple(np.stack([np.searchsorted(-impacts, -levels * step, "right") for impacts, step in zip(side, self.step)]) for side in self.impacts)
        #: A row's sum of impacts and the number of lists it was seen in share one number.
        self.unit = 1 << int(dims).bit_length()

    def top(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best rows other than the query's own; of equal scores the smaller ids."""
        count, lists = len(self.ids), np.flatnonzero(query)
        weights, signs = np.abs(query[lists]), (query[lists] > 0).astype(int)
        # A score is the sum of impacts, none below zero, and this constant.
        constant = int((np.where(query > 0, self.low, self.high) * query).sum())
        largest = int((weights * (self.high - self.low)[lists]).max(initial=0))
        other = self.ids != query_id
        members, gained, begin = np.flatnonzero(other), np.zeros(count, np.int64), np.zeros(len(lists), int)
        for share in BOUNDS:
            if len(members) <= max(FEW * count, 4 * k):
                break
            bound = int(share * largest)
            level = np.minimum(bound // (weights * self.step[lists]), LEVELS)
            end = np.where(signs == 1, self.ends[1][lists, level], self.ends[0][lists, level])
            for d, sign, weight, first, last in zip(lists.tolist(), signs.tolist(), (weights * self.unit).tolist(), begin.tolist(), end.tolist()):
                gained[self.postings[sign][d, first:last]] += self.impacts[sign][d, first:last] * weight + 1
            begin = end
            possible = gained // self.unit + (len(lists) - gained % self.unit) * bound
            possible[~other] = -1
            likely = np.argpartition(possible, -2 * k)[-2 * k :]
            worst = np.sort(self.rows[likely[other[likely]]] @ query)[-k] - constant
            members = np.flatnonzero((possible >= worst) & other)
        scores = self.rows[members] @ query
        best = np.lexsort((self.ids[members], -scores))[:k]
        return self.ids[members[best]], scores[best]


def search(found: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Each query's ``k`` best rows of an index; ``queries`` has ``vec_id`` and ``vector``.

    Queries travel to the blocks. Every block lies in one task, which first reads the block and
    then its queries one by one; a small index is copied so that all cores have work.
    """
    blocks = found.groupBy("size").agg(F.first("blocks").alias("blocks"))
    copies = max(1, found.sparkSession.sparkContext.defaultParallelism // max(1, found.count()))
    postings = found.select("size", "block", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias("copy"), F.lit(None).cast("long").alias("query_id"), "ids", "vectors", "postings")
    asked = queries.withColumn("size", F.size("vector")).join(blocks, "size").select(
        "size", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.pmod(F.xxhash64("vec_id"), F.lit(copies)).cast("int").alias("copy"),
        F.col("vec_id").alias("query_id"), F.lit(None).cast("array<long>").alias("ids"), F.col("vector").alias("vectors"), F.lit(None).cast("binary").alias("postings"),
    )
    place = ["size", "block", "copy"]
    # Nulls come first: a block before its queries.
    work = postings.unionByName(asked).repartition(*place).sortWithinPartitions(*place, "query_id")

    def answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = None
        for batch in batches:
            out = []
            for at, query_id in enumerate(batch.column("query_id").to_pylist()):
                vector = batch.column("vectors")[at].values.to_numpy().astype(np.int64)
                if query_id is None:
                    block = Block(batch.column("ids")[at].values.to_numpy(), vector, batch.column("postings")[at].as_py())
                elif block is not None:
                    ids, scores = block.top(query_id, vector, k)
                    out.append((np.full(len(ids), query_id), ids, scores))
                    continue
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], names=["query_id", "vec_id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    every = work.drop("size", "block", "copy").mapInArrow(answers, "query_id long, vec_id long, score long")
    return every.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` rows with the largest inner product for each query, exactly.

    ``vectors`` has ``vec_id`` and ``vector``, whole numbers of at most 2^20 in size; ``queries`` has the ``vec_id`` of the
    rows that search, each against all rows but its own. Returns query_id, rank (from 1), vec_id, score; of equal scores the
    smaller vec_id comes first. A query with fewer than ``k`` other rows gets them all. Vectors are compared with those of their own length. Null
    and empty vectors, ones with null or larger components, and null ids take no part; of rows with one id
    the smallest vector counts. An empty table gives no rows.
    """
    usable = F.col("vec_id").isNotNull() & (F.size("vector") > 0) & F.forall("vector", lambda x: F.coalesce(F.abs(x) <= LARGEST, F.lit(False)))
    valid = vectors.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>").alias("vector")).where(usable)
    valid = stored(valid.groupBy("vec_id").agg(F.min("vector").alias("vector")).select("vec_id", F.col("vector").cast("array<int>")), "whole-vectors")
    asking = valid.join(queries.select(F.col("vec_id").cast("long")).distinct(), "vec_id", "left_semi")
    return search(index(valid), asking, k)

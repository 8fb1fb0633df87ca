"""Approximate nearest neighbours by inner product: inverted lists with an adaptive scan of dimensions.

Vectors get one more component that makes all norms equal, so the largest inner
product is the smallest distance. Every vector goes to the list of its nearest
centroid, and a query probes the lists of its nearest centroids. Inside a list,
vectors are rotated at random and scanned in blocks of columns: after each block a
hypothesis test on the partial distance gives up candidates that are, with high
confidence, farther than the best ones so far. Survivors are ranked by their exact
inner product on the original vectors.

Equal vectors are searched once. A task takes a block of queries through a share of
the lists, a batch of vectors at a time, and keeps only each query's best answers so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from debtcast.llm.storage import stored

#: The centroids are fitted on at most this many vectors, drawn by a hash of their id.
SAMPLE = 20_000
PER_LIST, MOST_LISTS = 500, 4096
#: Share of the lists that a query probes.
PROBED = 0.75
#: Queries that a task answers together, and the shares that the lists are dealt into.
QUERIES_PER_BLOCK, SHARES = 8192, 16
#: Stands for the list of a query, before all lists.
QUERY = -1
COLUMNS = 16
#: Confidence of the rejection test: higher keeps more candidates.
EPSILON = 2.1


def level(vectors: np.ndarray, norm: float) -> np.ndarray:
    """Vectors with one more component, so that each has length ``norm``."""
    rest = np.sqrt(np.maximum(norm**2 - np.einsum("ij,ij->i", vectors, vectors), 0))
    return np.column_stack([vectors, rest])


def rotation(size: int, seed: int = 7) -> np.ndarray:
    """A random orthogonal matrix."""
    return np.linalg.qr(np.random.RandomState(seed).normal(size=(size, size)))[0]


def squared_distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return (x * x).sum(1)[:, None] + (y * y).sum(1)[None, :] - 2 * x @ y.T


def centroids(sample: np.ndarray, lists: int, rounds: int = 8) -> np.ndarray:
    """k-means centres of the sample."""
    centres = sample[np.random.RandomState(3).choice(len(sample), lists, replace=False)]
    for _ in range(rounds):
        nearest = np.concatenate([squared_distances(part, centres).argmin(1) for part in np.array_split(sample, max(1, len(sample) // 2000))])
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        count = np.bincount(nearest, minlength=lists)
        centres = np.where(count[:, None] > 0, sums / np.maximum(count, 1)[:, None], centres)
    return centres


def scan(query: np.ndarray, rotated: np.ndarray, k: int, limit: float = np.inf) -> np.ndarray:
    """Rows of ``rotated`` that may be among the ``k`` nearest to ``query`` and within the squared distance ``limit``, by partial distances."""
    size = rotated.shape[1]
    if len(rotated) <= 4 * k:
        return np.arange(len(rotated))
    partial = ((rotated[:, :COLUMNS] - query[:COLUMNS]) ** 2).sum(1)
    best = limit
    if best == np.inf:
        first = np.argpartition(partial, 2 * k)[: 2 * k]
        best = np.partition(((rotated[first] - query) ** 2).sum(1), k - 1)[k - 1]
    alive = np.arange(len(rotated))
    for seen in range(COLUMNS, size + COLUMNS, COLUMNS):
        seen = min(seen, size)
        slack = (1 + EPSILON / np.sqrt(seen)) ** 2 if seen < size else 1 + 1e-9
        near = partial <= best * seen / size * slack + 1e-12
        alive, partial = alive[near], partial[near]
        if seen == size:
            return alive
        part = slice(seen, seen + COLUMNS)
        partial = partial + ((rotated[alive, part] - query[part]) ** 2).sum(1)
    return alive


def matrix(column: pa.Array) -> np.ndarray:
    """A list column of equally long vectors as a matrix."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1) if len(column) else np.empty((0, 0))


class QueryBlock:
    """Queries that are answered together, with the ``k`` best answers of each so far."""

    def __init__(self, centres: np.ndarray, turn: np.ndarray, norm: float, probes: int, k: int):
        self.centres, self.turn, self.norm, self.probes, self.k = centres, turn, norm, probes, k
        self.reps, self.asked = [], []
        self.found = None

    def ask(self, reps: np.ndarray, vectors: np.ndarray) -> None:
        self.reps.extend(reps)
        self.asked.extend(vectors)

    def _start(self) -> None:
        """Ranks the lists for every query; the component added to a query is zero."""
        self.asked = np.array(self.asked)
        level_asked = np.column_stack([self.asked, np.zeros(len(self.asked))])
        self.turned = level_asked @ self.turn
        self.reach = self.norm**2 + (self.asked**2).sum(1)
        self.probed = np.zeros((len(self.asked), len(self.centres)), bool)
        for i in range(0, len(self.asked), 1024):
            order = np.argsort(squared_distances(level_asked[i : i + 1024], self.centres), axis=1, kind="stable")[:, : self.probes]
            np.put_along_axis(self.probed[i : i + 1024], order, True, axis=1)
        self.found = [(np.empty(0, np.int64), np.empty(0))] * len(self.asked)

    def search(self, number: int, reps: np.ndarray, vectors: np.ndarray) -> None:
        """Takes the vectors of one list, or some of them, into the answers of the queries that probe it."""
        if not self.reps:
            return
        if self.found is None:
            self._start()
        rotated = level(vectors, self.norm) @ self.turn
        for i in np.flatnonzero(self.probed[:, number]):
            ids, scores = self.found[i]
            # All vectors are equally long, so the worst score kept gives the distance that others must keep to.
            limit = self.reach[i] * (1 + 1e-9) - 2 * scores[-1] if len(ids) == self.k else np.inf
            alive = scan(self.turned[i], rotated, self.k, limit)
            if len(alive):
                ids, scores = np.append(ids, reps[alive]), np.append(scores, vectors[alive] @ self.asked[i])
                best = np.lexsort((ids, -scores))[: self.k]
                self.found[i] = ids[best], scores[best]

    def answers(self) -> pa.RecordBatch:
        found = self.found or []
        each = [np.repeat(np.array(self.reps[: len(found)], np.int64), [len(ids) for ids, _ in found])]
        each += [np.concatenate([one[n] for one in found]) if found else [] for n in (0, 1)]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(each, (pa.int64(), pa.int64(), pa.float64()))], names=["query_rep", "rep", "score"])


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, probed: float = PROBED) -> DataFrame:
    """The ``k`` nearest vectors of each query by inner product, approximately.

    ``vectors`` needs ``vec_id`` and ``embedding``; ``queries`` has the ``vec_id`` of those that
    search, each against all other rows. Returns query_id, rank (from 1), vec_id, score (inner
    product in double precision), nearest first, ties to the smaller vec_id. Null, empty and
    zero vectors, ones with null or non-finite components, and null ids take no part; a query
    with fewer other vectors gets them all. All vectors must have one length. An empty table gives no rows.
    """
    spark = vectors.sparkSession
    vector = F.col("embedding").cast("array<double>")
    usable = "vec_id is not null and size(vector) > 0 and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(vector, x -> x <> 0)"
    valid = vectors.select(F.col("vec_id").cast("long"), vector.alias("vector")).where(usable)
    # Of equal vectors, one is searched for; the k + 1 smallest ids can be results.
    by_vector = Window.partitionBy("vector").orderBy("vec_id")
    first = valid.withColumn("n", F.row_number().over(by_vector)).where(F.col("n") <= k + 1)
    distinct = first.groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    distinct = stored(distinct.select(F.col("ids")[0].alias("rep"), "vector", "ids"), "distinct-vectors")
    asking = valid.join(queries.select(F.col("vec_id").cast("long")).distinct(), "vec_id", "left_semi")
    asking = stored(asking.join(distinct, "vector").select(F.col("vec_id").alias("query_id"), "rep"), "queries")

    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    total, norm = distinct.agg(F.count("*"), F.max(length)).first()
    result = "query_rep long, rep long, score double"
    if not total or asking.isEmpty():
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = distinct.orderBy(F.xxhash64("rep"), "rep").limit(SAMPLE).select("vector").toArrow()
    fitted = level(matrix(sample.column(0).combine_chunks()), norm)
    lists = max(1, min(MOST_LISTS, total // PER_LIST, len(fitted)))
    centres = centroids(fitted, lists)
    turn = rotation(centres.shape[1])
    probes = max(min(lists, 8), round(probed * lists))

    @F.arrow_udf("int")
    def nearest_list(column: pa.Array) -> pa.Array:
        rows = matrix(column)
        return pa.array(squared_distances(level(rows, norm), centres).argmin(1).astype(np.int32) if len(rows) else [], pa.int32())

    # Every part holds one block of queries and one share of the lists. It keeps the best answers of its
    # queries over all its lists, so the answers grow with the queries and not with the lists too.
    askers = distinct.join(asking.select("rep").distinct(), "rep", "left_semi")
    blocks = -(-asking.select("rep").distinct().count() // QUERIES_PER_BLOCK)
    block, share = F.pmod(F.xxhash64("rep"), F.lit(blocks)), F.pmod(F.xxhash64("list"), F.lit(SHARES))
    asked = askers.select("rep", "vector", F.lit(QUERY).alias("list"), block.alias("block"), F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))).alias("share"))
    listed = distinct.select("rep", "vector", nearest_list("vector").alias("list"))
    listed = listed.select("*", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), share.alias("share"))
    work = asked.unionByName(listed).select((F.col("block") * SHARES + F.col("share")).cast("int").alias("part"), "list", "rep", "vector")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, block = None, None
        for batch in batches:
            parts, lists_, reps = (batch.column(name).to_numpy() for name in ("part", "list", "rep"))
            vectors = matrix(batch.column("vector"))
            starts = np.flatnonzero(np.r_[True, (np.diff(parts) != 0) | (np.diff(lists_) != 0)])
            for start, stop in zip(starts, np.r_[starts[1:], len(parts)]):
                if parts[start] != part:
                    if block:
                        yield block.answers()
                    part, block = parts[start], QueryBlock(centres, turn, norm, probes, k + 1)
                if lists_[start] == QUERY:
                    block.ask(reps[start:stop], vectors[start:stop])
                else:
                    block.search(lists_[start], reps[start:stop], vectors[start:stop])
        if block:
            yield block.answers()

    nearest = Window.partitionBy("query_rep").orderBy(F.desc("score"), "rep")
    # Queries come first in their part, then its lists one after the other.
    top = work.repartition(blocks * SHARES, "part").sortWithinPartitions("part", "list").mapInArrow(search, result)
    top = top.withColumn("n", F.row_number().over(nearest)).where(F.col("n") <= k + 1)
    each = top.join(distinct.select("rep", "ids"), "rep").select("query_rep", "score", F.explode("ids").alias("vec_id"))
    by_id = Window.partitionBy("query_rep").orderBy(F.desc("score"), "vec_id")
    each = each.withColumn("n", F.row_number().over(by_id)).where(F.col("n") <= k + 1)
    answers = each.groupBy("query_rep").agg(F.sort_array(F.collect_list(F.struct("n", "vec_id", "score"))).alias("found"))
    # A query leaves itself out, so k + 1 answers are enough for all queries with one vector.
    own = asking.join(answers, F.col("rep") == F.col("query_rep")).select(
        "query_id", F.posexplode(F.slice(F.filter("found", lambda f: f.vec_id != F.col("query_id")), 1, k)).alias("n", "f")
    )
    return own.select("query_id", (F.col("n") + 1).cast("int").alias("rank"), "f.vec_id", "f.score")

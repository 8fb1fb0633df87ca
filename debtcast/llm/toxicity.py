"""Toxicity by compression distance: how much shorter does a text window get with a toxic dictionary?

Two zstandard dictionaries are trained. The ordinary one holds words frequent in
ordinary texts; the toxic one holds the same words and those that mark toxic
texts, as toxic text is mostly ordinary too. A window of a text is compressed
with each. The difference in length is large only where the window holds toxic
wording. Each document is described by its largest and summed differences and its
number of windows, and a logistic curve fitted to training rows turns these into
a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 48
#: Most training documents of each class. They are drawn by a hash of their id.
TRAIN_TOXIC, TRAIN_ORDINARY = 2000, 6000
TOXIC_BYTES, ORDINARY_BYTES = 2048, 12_000
LONGEST_WORD = 40
#: Marks of toxic text: the least z-score of a word's share among toxic texts against that among others.
MIN_Z = 6.0


class Model(NamedTuple):
    """Both dictionaries, and the weights of the calibrated score (constant first)."""

    toxic: bytes
    ordinary: bytes
    weights: tuple[float, ...]


def windows(text: str) -> list[bytes]:
    """The whole text, lower-cased, in windows of whole words and at least ``WINDOW`` bytes."""
    flat = b" " + b" ".join(text.lower().encode().split())
    out, start = [], 0
    while start + 1 < len(flat):
        end = flat.find(b" ", start + WINDOW)
        end = len(flat) if end < 0 else end
        # A longer run without spaces is cut, with an overlap, so that every window stays small.
        end = min(end, start + 4 * WINDOW)
        out.append(flat[start : end + 1])
        start = end
    return out


@lru_cache(maxsize=4)
def compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    """A compressor for windows, primed with ``dictionary``, that writes no optional header fields."""
    primed = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY2, window_log=15, hash_log=14, chain_log=14, search_log=3, min_match=4,
        target_length=8, write_content_size=False, write_checksum=False, write_dict_id=False,
    )
    primed.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=primed, compression_params=params)


def lengths(dictionary: bytes, parts: list[bytes]) -> np.ndarray:
    """Compressed length of each window."""
    packed = compressor(dictionary).multi_compress_to_buffer(parts, threads=1)
    return np.fromiter(map(len, packed), np.int64, len(parts))


def features(text: str | None, toxic: bytes, ordinary: bytes) -> list[float]:
    """Constant, largest difference, second largest, clear differences per window, and log of the number of windows."""
    parts = windows(text or "")
    if not parts:
        return [1.0, 0.0, 0.0, 0.0, 0.0]
    gaps = np.concatenate([lengths(ordinary, parts[i : i + 4096]) - lengths(toxic, parts[i : i + 4096]) for i in range(0, len(parts), 4096)])
    top = np.sort(gaps)[-2:]
    second = max(0, int(top[0])) if len(top) > 1 else 0
    clear = np.maximum(gaps - 1, 0).sum() / len(parts)
    return [1.0, float(min(12, max(0, top[-1]))), float(min(12, second)), float(min(3.0, clear)), float(np.log(len(parts)))]


def word_counts(sample: DataFrame) -> DataFrame:
    """Number of toxic and of ordinary documents with each word."""
    words = F.array_distinct(F.split(F.lower("text"), r"[\x20\x09-\x0D]+"))
    rows = sample.select("toxic", F.explode(words).alias("word")).where(F.octet_length("word").between(1, LONGEST_WORD))
    return rows.groupBy("word").agg(F.count_if(F.col("toxic") == 1).alias("a"), F.count_if(F.col("toxic") == 0).alias("b"))


def z_score(n: int, m: int) -> Column:
    """How clearly a word's share differs between ``n`` toxic texts, ``a`` of them with it, and ``m`` others, ``b`` with it.

    The signed root of the likelihood ratio, which, unlike a difference over its standard
    error, does not take a rare word for telling because one or two toxic texts have it.
    """
    a, b = F.col("a"), F.col("b")
    share = (a + b) / (n + m)
    cells = [(a, n * share), (b, m * share), (n - a, n * (1 - share)), (m - b, m * (1 - share))]
    ratio = sum((F.when((k > 0) & (expected > 0), k * F.log(k / expected)).otherwise(0.0) for k, expected in cells), F.lit(0.0))
    return F.signum(a / n - b / m) * F.sqrt(2 * F.greatest(ratio, F.lit(0.0)))


def joined(words: list[str]) -> bytes:
    """Dictionary content. The end is cheapest to refer to, so the most telling words come last."""
    return b"".join(b" " + w.encode() for w in reversed(words)) + b" "


def fit(table: np.ndarray, labels: np.ndarray, ridge: float = 1e-2) -> tuple[float, ...]:
    """Logistic regression by Newton's method with a small ridge, so that separable classes have a finite fit."""
    weights = np.zeros(table.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(table @ weights, -30, 30)))
        slope = table.T @ (labels - p) - ridge * weights
        curve = (table * (p * (1 - p))[:, None]).T @ table + ridge * np.eye(table.shape[1])
        step = np.linalg.solve(curve, slope)
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return tuple(map(float, weights))


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """Learn dictionaries and calibration from labelled documents (``doc_id``, ``toxic`` 0 or 1).

    At most ``TRAIN_TOXIC`` and ``TRAIN_ORDINARY`` documents are used, whatever the size of the
    tables. Without a label of either class the model gives every text the score 0.
    """
    marked = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", "toxic").dropDuplicates(["doc_id"])
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = marked.where("toxic = 1").orderBy(*order).limit(TRAIN_TOXIC)
    chosen = chosen.union(marked.where("toxic = 0").orderBy(*order).limit(TRAIN_ORDINARY))
    # At most 8,000 ids.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where("text is not null")
    sample = sample.dropDuplicates(["doc_id"]).repartition(sample.sparkSession.sparkContext.defaultParallelism).persist()
    try:
        sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
        if len(sizes) < 2:
            return Model(b" ", b" ", (-30.0, 0.0, 0.0, 0.0, 0.0))
        n, m = sizes[1], sizes[0]
        counts = word_counts(sample).withColumn("z", z_score(n, m)).persist()
        telling = counts.where(F.col("z") >= MIN_Z)
        toxic = [r["word"] for r in telling.orderBy(F.desc("z"), "word").limit(TOXIC_BYTES // 8).collect()]
        usual = counts.where(F.col("z") < 2).orderBy(F.desc(F.col("b") * F.octet_length("word")), "word")
        ordinary = joined([r["word"] for r in usual.limit(ORDINARY_BYTES // 6).collect()])[-ORDINARY_BYTES:]
        counts.unpersist()
        both = joined(toxic)[-TOXIC_BYTES:] + ordinary

        @F.arrow_udf("array<double>")
        def described(texts: pa.Array) -> pa.Array:
            return pa.array([features(t.as_py(), both, ordinary) for t in texts], pa.list_(pa.float64()))

        rows = sample.select("toxic", described("text").alias("f")).collect()
    finally:
        sample.unpersist()
    return Model(both, ordinary, fit(np.array([r["f"] for r in rows]), np.array([r["toxic"] for r in rows], float)))


def toxicity(docs: DataFrame, model: Model, threshold: float = 0.3) -> DataFrame:
    """``docs`` with ``score`` (probability that a reader would label the text toxic) and ``predicted`` (1 from ``threshold``).

    Only ``text`` is read; columns of ``docs`` named score or predicted are replaced. Every
    window of a text counts. Null and empty texts get the score of a text without windows.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        weights = np.array(model.weights)
        values = [features(t.as_py(), model.toxic, model.ordinary) @ weights for t in texts]
        return pa.array(1 / (1 + np.exp(-np.clip(values, -30, 30))) if values else [], pa.float64())

    scored = docs.withColumn("score", score("text"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))

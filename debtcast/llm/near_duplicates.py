"""Near-duplicate documents: MinHash bands, sequential Bayesian verification, exact confirmation.

1. Each text becomes a set of word shingles, a MinHash signature and band keys. Texts
   with equal sets are linked through their smallest id and go on as one row.
2. In every band bucket each row meets one other, the bucket's hub: the row that shares
   buckets with most others, which is the original of a group of copies or close to it. The
   signatures of a pair are compared batch by batch, and the pair is dropped as soon as the
   posterior probability of the wanted similarity falls below the chosen miss probability.
3. Survivors are confirmed on their full shingle sets, each row first with its most
   promising partner. Rows that are still without a link meet a second hub.
4. In small buckets, rows that are still in different components meet each other. In
   large ones they meet only where they differ from the hub in the same way: two similar
   rows that aren't both similar to the hub must share some of their differences from
   it. So no component is left in parts, yet a large group never forms all its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debtcast.llm.components import components
from debtcast.llm.storage import stored

BANDS, ROWS = 32, 5
HASHES = BANDS * ROWS
#: Signature bytes compared between two looks at the posterior.
BATCH = 32
MISS = 1e-6
#: Rounds in which the rows of a bucket meet one of them, before those still apart meet each other.
HUB_ROUNDS = 2
#: Rows of a bucket up to which those still apart meet directly.
SMALL = 16


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer: every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHashes(dict):
    """64-bit hashes of words, with a bounded number remembered."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_set(text: str | None, words: int, known: WordHashes) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's word shingles.

    A-Z are lower-cased and words end at ASCII white space. A text with fewer words
    than a shingle is one shingle; one without words is the empty set.
    """
    split = (text or "").encode().lower().split()
    hashes = np.fromiter(map(known.__getitem__, split), np.uint64, len(split))
    width = min(words, len(hashes))
    if not width:
        return hashes
    out = np.full(len(hashes) - width + 1, width, np.uint64)
    for i in range(width):
        out = mixed(out * np.uint64(0x9E3779B97F4A7C15) + hashes[i : len(hashes) - width + 1 + i])
    return np.unique(out)


MULTIPLIERS, OFFSETS = (mixed(np.arange(s, s + HASHES, dtype=np.uint64)) | np.uint64(1) for s in (1, 10_001))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each of ``HASHES`` hash functions over a non-empty set."""
    least = np.full(HASHES, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 256):
        block = shingles[start : start + 256, None] * MULTIPLIERS
        block += OFFSETS
        np.minimum(least, block.min(axis=0), out=least)
    return mixed(least)


def fewest_matches(similarity: float, miss: float = MISS) -> list[int]:
    """For each number of batches seen, the fewest equal bytes with which a pair stays.

    Under a uniform prior the similarity of a pair with m of n equal hashes has a
    Beta(m + 1, n - m + 1) posterior. A pair is dropped when the probability of at least
    ``similarity`` is below ``miss``. Equal bytes by chance only keep pairs longer.
    """

    def at_least(m: int, n: int) -> float:
        return sum(math.comb(n + 1, k) * similarity**k * (1 - similarity) ** (n + 1 - k) for k in range(m + 1))

    return [next(m for m in range(n + 1) if at_least(m, n) >= miss) for n in range(BATCH, HASHES + 1, BATCH)]


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles, a fingerprint of the whole set, the signature's low bytes and the band keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            rows = []
            for text in batch.column(1):
                shingles = shingle_set(text.as_py(), words, known)
                if not len(shingles):
                    rows.append((0, None, None, None))
                    continue
                sig = signature(shingles)
                band = np.zeros(BANDS, np.uint64)
                for part in sig.reshape(BANDS, ROWS).T:
                    band = mixed(band * np.uint64(31) + part)
                keys = (band & ~np.uint64(31)) | np.arange(BANDS, dtype=np.uint64)
                rows.append((len(shingles), xxhash.xxh3_128_digest(shingles), sig.astype(np.uint8).tobytes(), keys.view(np.int64)))
            sizes, prints, sigs, keys = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()), pa.array(sigs, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "set_print", "sig", "bands"],
            )

    schema = "doc_id long, n_shingles long, set_print binary, sig binary, bands array<long>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def similar_size(a: str, b: str, similarity: float) -> str:
    """SQL condition on two set sizes without which the sets cannot be similar enough."""
    return f"least({a}, {b}) >= {similarity} * greatest({a}, {b}) - 1e-6"


def promising(pairs: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b, sig_a, sig_b) that sequential comparison of their signatures leaves, with ``equal`` bytes."""
    fewest = fewest_matches(similarity)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (
                np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, HASHES) for c in ("sig_a", "sig_b")
            )
            alive = np.arange(len(left))
            equal = np.zeros(len(left), np.int64)
            for i, least in enumerate(fewest):
                part = slice(i * BATCH, (i + 1) * BATCH)
                equal[alive] += (left[alive, part] == right[alive, part]).sum(axis=1)
                alive = alive[equal[alive] >= least]
            kept = batch.select(["a", "b"]).take(pa.array(alive))
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(equal[alive])], names=["a", "b", "equal"])

    return pairs.select("a", "b", "sig_a", "sig_b").mapInArrow(run, "a long, b long, equal long")


def pruned(pairs: DataFrame, rows: DataFrame, similarity: float) -> DataFrame:
    """The promising ones of the candidate pairs (a, b), whose signatures are in ``rows``."""
    sized = rows.select("doc_id", "n_shingles", "sig")
    for end in ("a", "b"):
        side = sized.select(F.col("doc_id").alias(end), F.col("n_shingles").alias(f"n_{end}"), F.col("sig").alias(f"sig_{end}"))
        pairs = pairs.join(side, end)
    return promising(pairs.where(similar_size("n_a", "n_b", similarity)), similarity)


def with_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """``pairs`` with the texts of both ends, text_a and text_b."""
    for end in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("doc_id").alias(end), F.col("text").alias(f"text_{end}")), end)
    return pairs


def confirmed(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets share at least ``percent`` per cent of their union."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        last: tuple[int | None, np.ndarray] = (None, np.empty(0, np.uint64))
        for batch in batches:
            keep = []
            for a, text_a, text_b in zip(batch.column("a").to_pylist(), batch.column("text_a"), batch.column("text_b")):
                if last[0] != a:
                    last = (a, shingle_set(text_a.as_py(), words, known))
                other = shingle_set(text_b.as_py(), words, known)
                shared = len(np.intersect1d(last[1], other, assume_unique=True))
                keep.append(100 * shared >= percent * (len(last[1]) + len(other) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return with_texts(pairs, texts).select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def differences(rows: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The shingles in which each row b differs from its hub a, as far as they can lead to a similar row.

    With s the wanted similarity and t = (1 - s) / (1 + s), sets x and y are similar if their
    symmetric difference has at most t (|x| + |y|) members. Per difference: item, its ``place``
    among the row's differences (those added to the hub's set first), their number ``d``, the
    set sizes ``n`` and ``hub_n``, and whether the row is ``far`` from its hub, that is, not similar.
    Places beyond t (|x| + |x| / s) are left out: from there on too few differences remain to
    share. Shingles missing from the row matter only if it is far or smaller than its hub.
    """
    similarity = percent / 100
    reach = (1 - similarity) / (1 + similarity) * (1 + 1 / similarity)
    schema = "a long, b long, component long, item long, place int, added boolean, d int, n int, hub_n int, far boolean"
    names = [column.split()[0] for column in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        hubs: dict[int, np.ndarray] = {}
        for batch in batches:
            parts, size = [], 0
            ids = (batch.column(c).to_pylist() for c in ("a", "b", "component"))
            for a, b, component, text_a, text_b in zip(*ids, batch.column("text_a"), batch.column("text_b")):
                if a not in hubs:
                    if len(hubs) >= 64:
                        hubs.clear()
                    hubs[a] = shingle_set(text_a.as_py(), words, known)
                hub, own = hubs[a], shingle_set(text_b.as_py(), words, known)
                added, missing = (np.setdiff1d(x, y, assume_unique=True) for x, y in ((own, hub), (hub, own)))
                far = 100 * (len(own) - len(added)) < percent * (len(hub) + len(added))
                items = np.concatenate([added, missing]) if far or len(own) < len(hub) else added
                items = items[: int(reach * len(own) + 1e-6) + 1]
                place = np.arange(len(items), dtype=np.int32)
                row = (len(added) + len(missing), len(own), len(hub), far)
                parts.append((a, b, component, items.view(np.int64), place, place < len(added), *row))
                size += len(items)
                if size > 200_000:
                    yield flat(parts)
                    parts, size = [], 0
            if parts:
                yield flat(parts)

    def flat(parts: list[tuple]) -> pa.RecordBatch:
        """One record per item; the values of a row are repeated."""
        counts = [len(part[3]) for part in parts]
        kinds = (np.int64, np.int64, np.int64, None, None, None, np.int32, np.int32, np.int32, np.bool_)
        columns = [np.concatenate(c) if kind is None else np.repeat(np.array(c, kind), counts) for c, kind in zip(zip(*parts), kinds)]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)

    return with_texts(rows, texts).select("a", "b", "component", "text_a", "text_b").mapInArrow(run, schema)


def alike_apart_from_hub(rows: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs (a, b) of rows in different components that share enough differences from their common hub to be similar.

    ``rows`` has a row ``b``, its ``component`` and its hub ``a``. Similar x and y share at least
    (d_x + d_y - t (|x| + |y|)) / 2 differences, so the first one they share has at least as many
    from its place on. If one of them is far from the hub, that is at least one; and they share
    only missing shingles just if the other one is smaller than the hub.
    """
    items = stored(differences(rows, texts, words, percent), "differences")
    x, y = items.where("added or far").alias("x"), items.where("added or n < hub_n").alias("y")
    meet = (
        "x.a = y.a and x.item = y.item and x.component <> y.component and (x.far or y.far) and (x.b < y.b or not x.added) and "
        + similar_size("x.n", "y.n", percent / 100)
        + f" and 2 * least(x.d - x.place, y.d - y.place) >= x.d + y.d - (x.n + y.n) * {(100 - percent) / (100 + percent)}D - 1e-6"
    )
    return x.join(y, F.expr(meet)).select(F.least("x.b", "y.b").alias("a"), F.greatest("x.b", "y.b").alias("b")).distinct()


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Components of documents whose shingle sets share at least ``percent`` per cent of their union.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one row per
    input row: doc_id, n_shingles, component_id (the smallest doc_id reachable through
    links) and kept (doc_id = component_id). A null text or one without words has an
    empty set, is linked with nothing and is kept. Repeated rows of one doc_id with
    equal text get equal results. A null doc_id takes no part in links; its component is null and it is kept.
    """
    similarity = percent / 100
    rows = stored(signatures(docs, words), "signatures")
    named = rows.where("doc_id is not null and n_shingles > 0")
    leaders = named.groupBy("set_print").agg(F.min("doc_id").alias("leader"))
    same = stored(named.join(leaders, "set_print").select("doc_id", "leader").distinct(), "equal-sets")
    single = same.where("doc_id = leader").select("doc_id")
    rows_once = stored(named.join(single, "doc_id").dropDuplicates(["doc_id"]), "distinct-sets")

    members = rows_once.select(F.explode("bands").alias("band"), F.col("doc_id").alias("b"))
    shared = stored(members.join(members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1"), "band"), "shared-bands")
    shared = shared.join(shared.groupBy("b").agg(F.sum("n").alias("met")), "b")
    hubs = shared.groupBy("band").agg(F.max_by("b", F.struct("met", -F.col("b"))).alias("hub"))
    buckets = stored(shared.join(hubs, "band"), "buckets")
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(buckets.select(F.col("b").alias("doc_id")).distinct(), "doc_id", "left_semi")
    texts = stored(texts.dropDuplicates(["doc_id"]), "bucket-texts")

    def apart(pairs: DataFrame, groups: DataFrame) -> DataFrame:
        """Pairs whose ends lie in different components so far."""
        for end in ("a", "b"):
            group = groups.select(F.col("id").alias(end), F.col("component").alias(f"group_{end}"))
            pairs = pairs.join(group, end, "left").withColumn(f"group_{end}", F.coalesce(f"group_{end}", end))
        return pairs.where("group_a <> group_b").select("a", "b")

    # Each round, the rows of a bucket meet one of them, first its hub and then the row without links
    # that shares most buckets, so that a large group grows together without forming its pairs.
    links, groups, open_rows = None, None, buckets.withColumn("a", F.col("hub"))
    for _ in range(HUB_ROUNDS):
        candidates = open_rows.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        candidates = stored(pruned(apart(candidates, groups) if groups else candidates, rows_once, similarity), "pruned")
        best = candidates.groupBy("b").agg(F.max(F.struct("equal", "a")).alias("top")).select("top.a", "b")
        for pairs in (best, candidates):
            new = stored(confirmed(apart(pairs, groups) if groups else pairs, texts, words, percent), "confirmed")
            links = links.union(new) if links else new
            groups = stored(components(links), "components")
        # Only buckets whose members lie in two components or more have pairs left.
        grouped = buckets.join(groups.select(F.col("id").alias("b"), "component"), "b", "left").select(
            "band", "b", "n", "met", "hub", F.coalesce("component", "b").alias("component"), F.isnull("component").alias("alone")
        )
        mixed_bands = grouped.groupBy("band").agg(
            F.min("component").alias("lo"), F.max("component").alias("hi"), F.max_by("b", F.struct("alone", "met", -F.col("b"))).alias("a")
        )
        open_rows = stored(grouped.join(mixed_bands.where("lo < hi").select("band", "a"), "band"), "open-buckets")

    # Rows carry their signatures into the join, so its pairs are compared where they arise and only
    # promising ones are shuffled. A pair arises in the first band its rows share (a key ends in its
    # band's number).
    sized = open_rows.where(F.col("n") <= SMALL).join(rows_once.select(F.col("doc_id").alias("b"), "n_shingles", "sig", "bands"), "b")
    x, y = sized.alias("x"), sized.alias("y")
    meet = (
        "x.band = y.band and x.b < y.b and x.component <> y.component and "
        + similar_size("x.n_shingles", "y.n_shingles", similarity)
        + " and not arrays_overlap(slice(x.bands, 1, int(x.band & 31)), slice(y.bands, 1, int(y.band & 31)))"
    )
    rest = x.join(y, F.expr(meet)).select(
        F.col("x.b").alias("a"), F.col("y.b").alias("b"), F.col("x.sig").alias("sig_a"), F.col("y.sig").alias("sig_b")
    )
    large = open_rows.where((F.col("n") > SMALL) & (F.col("b") != F.col("hub"))).select(F.col("hub").alias("a"), "b", "component").distinct()
    far = pruned(alike_apart_from_hub(large, texts, words, percent), rows_once, similarity)
    rest = stored(promising(rest, similarity).union(far).select("a", "b").distinct(), "pruned")
    links = links.union(confirmed(rest, texts, words, percent))
    links = links.union(same.where("doc_id <> leader").select(F.col("leader").alias("a"), F.col("doc_id").alias("b")))
    found = components(links)
    return (
        rows.select("doc_id", "n_shingles")
        .join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )

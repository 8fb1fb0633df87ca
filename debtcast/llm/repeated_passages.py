"""Removing long passages that occur more than once in a corpus, by induced suffix sorting.

1. Every string of ``length`` bytes has an anchor, a hash of one of its pieces that any
   equal string shares at the same distance. Anchors seen once rule out most of the corpus.
2. The runs of strings with a repeated anchor are cut out. Equal runs are counted and
   go on as one; runs with equal anchors go to the same shard. Where very many different
   runs share an anchor, they are first split by the distance of their strings to it and by
   the bytes that strings at such distances have in common if they are equal.
3. A shard lines its runs up at their anchors and sorts their suffixes from right to
   left. The order at one column, and the common prefix of each pair of neighbours,
   follow from those one column further right and the byte before: the sort is
   induced and never compares strings. The lined-up bytes, several times the size of the
   runs, lie in a file and are read column by column.
4. A string whose neighbour shares all its bytes is repeated. What repeated strings
   cover is removed from the texts.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debtcast.llm.passages import PIECE, anchored_runs
from debtcast.llm.storage import stored

#: Runs in one shard, and entries (of 16 to 30 bytes) up to which a small table is copied to every task instead of shuffling the texts.
PER_SHARD = 20_000
#: Most different runs that stay together because of their anchor.
PER_GROUP = 2_000
COPIED_ROWS = 500_000


def least_between(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The smallest of values[first..last] for each pair, from minima over powers of two."""
    span = np.frexp(last - first + 1)[1] - 1
    out = np.empty(len(first), values.dtype)
    table = values
    for k in range(int(span.max(initial=0)) + 1):
        mine = span == k
        out[mine] = np.minimum(table[first[mine]], table[last[mine] - (1 << k) + 1])
        table = np.minimum(table[: -(1 << k)], table[1 << k :]) if len(table) > 1 << k else table[:0]
    return out


def repeated_in_shard(runs: list[bytes], before: np.ndarray, length: int) -> list[np.ndarray]:
    """For each run, which of its ``length``-byte strings occur in another run of the shard.

    ``before`` is the anchor's distance from the start of each run.
    """
    sizes = np.fromiter(map(len, runs), np.int64, len(runs))
    shift = int(before.max(initial=0)) - before
    width = int((shift + sizes).max(initial=0))
    hits = [np.zeros(n - length + 1, bool) for n in sizes]
    order = np.arange(len(runs))
    common = np.zeros(len(runs), np.uint16)
    with tempfile.TemporaryFile() as file:
        # Column-wise, with 0 where a run has no byte, so that only real bytes can be equal to real bytes.
        columns = np.memmap(file, np.uint16, "w+", shape=(width, len(runs)))
        for at in range(0, len(runs), 1024):
            block = np.zeros((min(1024, len(runs) - at), width), np.uint16)
            for row, (text, s) in enumerate(zip(runs[at : at + 1024], shift[at : at + 1024])):
                block[row, s : s + len(text)] = np.frombuffer(text, np.uint8).astype(np.uint16) + 1
            columns[:, at : at + 1024] = block.T
        for column in range(width - 1, -1, -1):
            byte = columns[column][order]
            moved = np.argsort(byte, kind="stable")
            byte = byte[moved]
            same = np.flatnonzero(byte[1:] == byte[:-1])
            follows = np.zeros(len(runs), np.uint16)
            follows[same + 1] = np.minimum(least_between(common, moved[same] + 1, moved[same + 1]) + 1, length)
            order, common = order[moved], follows
            whole = common >= length
            whole[:-1] |= whole[1:]
            for i in order[whole]:
                place = column - shift[i]
                if 0 <= place < len(hits[i]):
                    hits[i][place] = True
    return hits


def spans(starts: np.ndarray, counts: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Maximal stretches [start, end) covered by strings of ``length`` bytes that start at the given runs of positions."""
    out: list[tuple[int, int]] = []
    for i in np.argsort(starts, kind="stable"):
        start, end = int(starts[i]), int(starts[i] + counts[i] - 1 + length)
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def joined(texts: DataFrame, side: DataFrame, key: str | list[str], how: str, rows: int) -> DataFrame:
    """Join texts with a table of ``rows`` entries, which is copied to every task only where it is small."""
    return texts.join(F.broadcast(side) if rows <= COPIED_ROWS else side, key, how)


def entries(table: DataFrame, column: str) -> int:
    """Number of array entries in a column of a whole table."""
    return table.agg(F.coalesce(F.sum(F.size(column)), F.lit(0))).first()[0]


def runs_of(texts: DataFrame, length: int) -> DataFrame:
    """(text_key, h, start, count, before) of all anchored runs of the texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                found = [anchored_runs(t.as_py().encode(), length) for t in part.column(1)]
                keys = np.repeat(part.column(0).to_numpy(), [len(f[0]) for f in found])
                h, start, count, before = (np.concatenate(c) for c in zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys), pa.array(h.astype(np.int64)), *(pa.array(c.astype(np.int32)) for c in (start, count, before))],
                    names=["text_key", "h", "start", "count", "before"],
                )

    return texts.select("text_key", "text").mapInArrow(run, "text_key long, h long, start int, count int, before int")


def cut_out(texts: DataFrame, length: int) -> DataFrame:
    """The bytes of each text's ``runs``: text_key, h, start, count, before, print and, once per task and print, bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: set[bytes] = set()
        for batch in batches:
            for key, text, runs in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                raw, rows = text.as_py().encode(), []
                for r in runs.as_py():
                    piece = raw[r["start"] : r["start"] + r["count"] - 1 + length]
                    mark = xxhash.xxh3_128_digest(piece)
                    rows.append((key, r["h"], r["start"], r["count"], r["before"], mark, None if mark in sent else piece))
                    if len(sent) < 1_000_000:
                        sent.add(mark)
                kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.binary())
                names = ["text_key", "h", "start", "count", "before", "print", "bytes"]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    schema = "text_key long, h long, start int, count int, before int, print binary, bytes binary"
    return texts.select("text_key", "text", "runs").mapInArrow(run, schema)


def halves(runs: DataFrame, width: int, length: int) -> DataFrame:
    """Cut runs, whose strings lie ``low`` to ``low + 2 * width`` from the anchor, in two by that distance.

    All strings of a half cover the same ``length - width + 1`` bytes around the anchor, so equal
    strings get equal keys. At width 1 these bytes are the string itself.
    """
    low = F.explode(F.array(F.col("low"), F.col("low") + width)).alias("at")
    cut = runs.select("*", low).withColumns(
        {"first": F.greatest(F.lit(0), F.col("before") - F.col("at") - width + 1), "last": F.least(F.col("count") - 1, F.col("before") - F.col("at"))}
    )
    cut = cut.where("first <= last").select(
        "h", "print", "key", F.col("at").alias("low"), (F.col("from") + F.col("first")).alias("from"),
        (F.col("before") - F.col("first")).alias("before"), (F.col("last") - F.col("first") + 1).alias("count"),
        F.substr("bytes", F.col("first") + 1, F.col("last") - F.col("first") + length).alias("bytes"),
    )
    core = F.substr("bytes", F.col("before") - F.col("low") + 1, F.lit(length - width + 1))
    return cut.withColumns({"key": F.xxhash64("key", "low", core), "mark": F.unhex(F.md5("bytes"))})


def grouped_runs(kinds: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """Distinct runs to be sorted, by ``key`` in groups of at most ``PER_GROUP``, and repeated strings found on the way."""
    runs = kinds.select("h", "print", F.col("h").alias("key"), F.lit(0).alias("low"), F.lit(0).alias("from"), "before", "count", "bytes")
    columns = [c for c in runs.columns if c != "key"]
    whole = kinds.where("copies > 1").select("h", "print", F.lit(0).alias("from"), "count")
    ready = runs.limit(0)
    width = 1 << (length - PIECE).bit_length()
    while True:
        groups = stored(runs.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "anchor-groups")
        # At most one row for every PER_GROUP runs.
        large = F.broadcast(groups.where(F.col("n") > PER_GROUP).select("key"))
        ready = ready.unionByName(runs.join(large, "key", "left_anti").join(groups.select("key"), "key", "left_semi"))
        # Parts of width 1 are single strings, and those left then are all different.
        if width == 1 or not groups.where(F.col("n") > PER_GROUP).limit(1).count():
            return ready, whole
        width //= 2
        parts = halves(runs.join(large, "key", "left_semi"), width, length)
        distinct = parts.groupBy("key", "mark").agg(F.count("*").alias("copies"), F.first(F.struct(*columns)).alias("run"))
        distinct = stored(distinct, "split-runs")
        again = distinct.where("copies > 1").select("key", "mark")
        whole = whole.unionByName(joined(parts, again, ["key", "mark"], "left_semi", again.count()).select("h", "print", "from", "count"))
        runs = distinct.select("key", "run.*")


def repeated_runs(pieces: DataFrame, length: int) -> DataFrame:
    """(h, print, from, count): the repeated strings of each distinct run, as runs of offsets in it."""
    kinds = pieces.groupBy("h", "print").agg(
        F.max("bytes").alias("bytes"), F.max("before").alias("before"), F.max("count").alias("count"), F.count("*").alias("copies")
    )
    kinds = stored(kinds, "distinct-runs")
    ready, whole = grouped_runs(kinds, length)
    mixed = stored(ready.select("h", "print", "key", "from", "bytes", "before"), "mixed-runs")
    shards = max(1, -(-mixed.count() // PER_SHARD))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        if not table.num_rows:
            return
        hits = repeated_in_shard(table.column("bytes").to_pylist(), table.column("before").to_numpy().astype(np.int64), length)
        edges = [np.flatnonzero(np.diff(h.astype(np.int8), prepend=0, append=0)).reshape(-1, 2) for h in hits]
        owner = np.repeat(np.arange(len(edges)), list(map(len, edges)))
        rows = table.select(["h", "print"]).take(pa.array(owner)).combine_chunks()
        found = np.concatenate(edges).astype(np.int32)
        start = found[:, 0] + table.column("from").to_numpy()[owner]
        for batch in rows.append_column("from", pa.array(start)).append_column("count", pa.array(found[:, 1] - found[:, 0])).to_batches():
            yield batch

    sorted_runs = mixed.repartition(shards, "key").mapInArrow(run, "h long, print binary, from int, count int")
    return whole.union(sorted_runs)


def remove_repeated_passages(docs: DataFrame, length: int = 400) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that starts anywhere else too.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Texts are taken as UTF-8
    bytes (null: empty), and strings never cross texts. All are judged on the input, so of two
    copies neither stays. Returns one row per input row: doc_id, n_bytes, removed (array of
    [start, end) byte offsets, maximal) and kept (the other bytes). Repeated rows are copies of
    each other. Texts shorter than ``length`` and empty tables come back unchanged.
    """
    assert length > PIECE
    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_key", F.xxhash64("text"))
    long = keyed.where(F.octet_length("text") >= length)
    # Of equal texts, which are all covered from end to end, one is looked through for the others' sake.
    own = F.coalesce("doc_id", F.lit(-(1 << 63)))
    copies = long.groupBy("text_key").agg(F.min(own).alias("reader"), F.count("*").alias("n")).where("n > 1")
    copies = stored(copies.select("text_key", "reader"), "equal-texts")
    texts = joined(long, copies, "text_key", "left", copies.count()).where(F.col("reader").isNull() | (F.col("reader") == own))

    runs = stored(runs_of(texts, length), "anchors")
    repeated = stored(runs.groupBy("h").agg(F.count("*").alias("n")).where("n > 1"), "repeated-anchors")
    # Very common anchors are few. They are copied to every task, so that no task gets all runs of one.
    common = F.broadcast(repeated.where(F.col("n") > PER_GROUP).select("h"))
    rarer = runs.join(common, "h", "left_anti").join(repeated, "h", "left_semi")
    candidates = runs.join(common, "h", "left_semi").unionByName(rarer).groupBy("text_key").agg(F.collect_set(F.struct("h", "start", "count", "before")).alias("runs"))
    candidates = stored(candidates, "candidate-runs")
    pieces = stored(cut_out(joined(texts, candidates, "text_key", "inner", entries(candidates, "runs")), length), "runs")
    found = pieces.select("text_key", "h", "print", "start").join(repeated_runs(pieces, length), ["h", "print"])
    marks = found.groupBy("text_key").agg(F.collect_set(F.struct((F.col("start") + F.col("from")).alias("start"), "count")).alias("marks"))
    marks = stored(marks, "repeated-strings")

    @F.arrow_udf("struct<removed: array<struct<start: int, end: int>>, kept: binary>")
    def cleaned(texts: pa.Array, marks: pa.Array, copied: pa.Array) -> pa.Array:
        rows = []
        for text, found, whole in zip(texts, marks, copied):
            raw = text.as_py().encode()
            if whole.as_py():
                gone = [(0, len(raw))]
            elif found.is_valid:
                gone = spans(*(found.values.field(c).to_numpy() for c in ("start", "count")), length)
            else:
                gone = []
            edges = [0, *(e for span in gone for e in span), len(raw)]
            kept = b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2]))
            rows.append({"removed": [{"start": a, "end": b} for a, b in gone], "kept": kept})
        span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
        return pa.array(rows, pa.struct([("removed", pa.list_(span)), ("kept", pa.binary())]))

    marked = joined(joined(keyed, copies, "text_key", "left", copies.count()), marks, "text_key", "left", entries(marks, "marks"))
    result = marked.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), cleaned("text", "marks", F.col("reader").isNotNull()).alias("c"))
    return result.select("doc_id", "n_bytes", "c.removed", "c.kept")

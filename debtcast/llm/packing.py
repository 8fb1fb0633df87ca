"""Packing documents into training sequences by the sum-of-squares rule.

Documents become token pieces of at most one sequence. Full pieces fill a
sequence each. The others are dealt evenly over partitions, and each
partition places them one after the other, longest first: among the open sequences with
enough room, and a new one, a piece goes where the sum of squared counts of
open sequences per residual gap becomes smallest. The rule keeps all gaps
in stock, so most sequences fill up exactly. Its state is one list of open
sequences per gap, so a task streams through its rows.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The published split pattern of the byte-level vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts with a run this long, or with a special string, go to the tokenizer that reads special
#: strings and merges runs of any length in n log n time. Both give the same ids.
LONG_RUN = re.compile(r"\S{5000}")

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class ByteLevelEncoder:
    """Token ids of whole texts with the byte-level vocabulary ``<stem>.tiktoken`` / ``<stem>.json``."""

    def __init__(self, stem: str):
        import tiktoken
        from tokenizers import Tokenizer

        with open(f"{stem}.tiktoken", "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self.fast = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.full = Tokenizer.from_file(f"{stem}.json")

    def ids(self, text: str) -> np.ndarray:
        if "<|" in text or LONG_RUN.search(text):
            return np.array(self.full.encode(text, add_special_tokens=False).ids, np.uint32)
        return self.fast.encode_to_numpy(text, disallowed_special=())


@lru_cache(maxsize=2)
def encoder(stem: str) -> ByteLevelEncoder:
    """One encoder per worker process and vocabulary."""
    return ByteLevelEncoder(stem)


def cut(n_tokens: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of a document; only the first may be shorter than ``capacity``."""
    first = n_tokens % capacity or capacity
    return [(0, first), *((start, capacity) for start in range(first, n_tokens, capacity))]


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int, end_id: int) -> DataFrame:
    """The pieces of every document: its ids and then ``end_id``, cut only where they exceed ``capacity``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary).ids
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py() or "").astype("<u4").tobytes() + end
                for piece, (start, length) in enumerate(cut(len(ids) // 4, capacity)):
                    rows.append((doc_id, piece, start, length, zlib.crc32(ids[4 * start : 4 * (start + length)])))
            columns = list(zip(*rows)) or [()] * 5
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECES)


class OpenSequences:
    """Open sequences by residual gap, and the sum-of-squares choice among them."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.count = np.zeros(capacity + 1, np.int64)
        self.open: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.made = 0

    def place(self, length: int) -> tuple[int, int]:
        """The sequence number and offset for a piece of ``length`` tokens.

        Moving one sequence from gap g to g - length changes the sum of squares by
        2 (count[g - length] - count[g]) + 2, by -2 count[g] + 1 where it fills up, and
        a new sequence changes it by 2 count[capacity - length] + 1. On a tie the
        smallest gap wins.
        """
        n = self.count
        change = 2 * (n[: self.capacity + 1 - length] - n[length:]) + 2
        change[0] -= 1
        change[n[length:] == 0] = np.iinfo(np.int64).max
        change[-1] = 2 * n[self.capacity - length] + 1
        gap = length + int(change.argmin())
        if gap == self.capacity:
            sequence = self.made
            self.made += 1
        else:
            sequence = self.open[gap].pop()
            n[gap] -= 1
        if left := gap - length:
            self.open[left].append(sequence)
            n[left] += 1
        return sequence, self.capacity - gap


def pack(
    docs: DataFrame, vocabulary: str, capacity: int = 1024, end_id: int = 2, per_partition: int = 100_000
) -> DataFrame:
    """Pack every document into sequences of at most ``capacity`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. ``vocabulary`` is the
    path of the byte-level vocabulary without its ending. Returns one row per piece: doc_id,
    piece (from 0), start, length, ids_crc32 (of the ids as little-endian unsigned 32-bit
    numbers), sequence_id, offset. A null or empty text is the single token ``end_id``;
    repeated rows are packed each; an empty table gives no rows. About ``per_partition``
    short pieces are packed together; only their last open sequences stay partly empty.
    """
    from debtcast.llm.storage import stored

    pieces = stored(token_pieces(docs, vocabulary, capacity, end_id), "pieces")
    full = pieces.where(F.col("length") == capacity)
    short = pieces.where(F.col("length") < capacity)
    partitions = max(1, round(short.count() / per_partition))
    packed = f"{PIECES}, sequence_id long, offset long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = OpenSequences(capacity)
        first = TaskContext.get().partitionId() << 40
        for batch in batches:
            placed = [sequences.place(n) for n in batch.column("length").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([first + s for s, _ in placed], pa.int64()), pa.array([o for _, o in placed], pa.int64())],
                names=[*batch.schema.names, "sequence_id", "offset"],
            )

    # Full pieces are numbered below zero, apart from the packed sequences.
    alone = full.withColumn("sequence_id", -1 - F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("long"))
    # Short pieces come last and fill the gaps that long ones leave.
    dealt = short.repartition(partitions).sortWithinPartitions(F.desc("length"))
    return dealt.mapInArrow(run, packed).unionByName(alone)

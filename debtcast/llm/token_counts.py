"""Token counts of whole texts without keeping any token.

An Arrow function receives batches of texts and returns lengths only. Each
text is split at spaces and line breaks, which no token of the vocabulary
crosses, so the counts of the parts add up to the count of the whole text
and a text of any length needs little memory. Parts seen before are
looked up; the others go to the tokenizer in batches of about equal bytes.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BATCH_BYTES = 1 << 20
KNOWN_PARTS = 600_000


def byte_batches(parts: Iterable[str], limit: int = BATCH_BYTES) -> Iterator[list[str]]:
    """Group strings into batches of at most ``limit`` characters (a longer string is a batch of its own)."""
    batch: list[str] = []
    held = 0
    for part in parts:
        if batch and held + len(part) > limit:
            yield batch
            batch, held = [], 0
        batch.append(part)
        held += len(part)
    if batch:
        yield batch


class PartCounts(dict):
    """Token counts by text part, with at most ``KNOWN_PARTS`` parts remembered."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def learn(self, parts: set[str]) -> None:
        new = {part for part in parts if part not in self}
        if len(self) + len(new) > KNOWN_PARTS:
            self.clear()
            new = parts
        for batch in byte_batches(new):
            encoded = self.tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            self.update(zip(batch, map(len, encoded)))

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        parts = text.replace("\n", " ").split(" ")
        self.learn(set(parts))
        return sum(map(self.__getitem__, parts))


@lru_cache(maxsize=2)
def part_counts(tokenizer_file: str) -> PartCounts:
    """One counter per worker process and vocabulary."""
    return PartCounts(tokenizer_file)


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of each document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one row
    per input row (repeated rows and null ids included): doc_id, n_bytes (UTF-8),
    n_tokens, over_limit (more than ``limit`` tokens). A null or empty text has 0
    bytes and 0 tokens. No begin, end or padding tokens are counted; special strings
    that stand in a text count as the tokenizer treats them by default.
    """

    @F.arrow_udf("long")
    def n_tokens(texts: pa.Array) -> pa.Array:
        counts = part_counts(tokenizer_file)
        return pa.array([counts.count(t.as_py()) for t in texts], pa.int64())

    counted = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        n_tokens("text").alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)

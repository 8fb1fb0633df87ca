"""The corpus operators as jobs over whole input tables, with production parameters.

Each job takes (spark, tables_dir) and returns a lazy DataFrame. Vocabulary files are
read from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from debtcast.llm import exact_search, mixing, near_duplicates, neighbours, outliers, packing, repeated_passages, surrogates, token_counts, toxicity
from debtcast.llm.storage import table

#: One document in four is never learnt from.
HELD_OUT = "coalesce(crc32(cast(doc_id as string)) % 4 = 2, false)"


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeated_passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes left of every document after removing what 400-byte strings found elsewhere cover."""
    cleaned = repeated_passages.remove_repeated_passages(table(spark, tables_dir, "documents"), 400)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda a, s: a + s.end - s.start)
    return cleaned.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every vector whose id is divisible by 20."""
    vectors = table(spark, tables_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), 20)


def personal_data_surrogates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its personal data replaced, under the secret key in CORPUS_KEY or a random one."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return surrogates.replace_personal_data(docs, surrogates.secret_key())


def token_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, and whether it exceeds 2,048."""
    return token_counts.count_tokens(table(spark, tables_dir, "documents"), vocabulary("word_bpe_49k.json"), 2048)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document a mix with source weights 5, 2, 1 takes."""
    mixed = mixing.mix(table(spark, tables_dir, "documents"), (5, 2, 1), 1.5, 2.0)
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labelled documents that are not held out."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    model = toxicity.train(docs, table(spark, tables_dir, "labels").where(f"not {HELD_OUT}"))
    return toxicity.toxicity(docs, model, 0.3).select("doc_id", F.expr(HELD_OUT).alias("held_out"), "score", "predicted")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in training sequences of 1,024 tokens."""
    return packing.pack(table(spark, tables_dir, "documents"), vocabulary("byte_bpe_50k"), 1024, end_id=2)


def quality_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether it passes the quality rules."""
    return outliers.quality_verdicts(table(spark, tables_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 per cent of their four-word shingles."""
    return near_duplicates.near_duplicates(table(spark, tables_dir, "documents"), words=4, percent=80)


def exact_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 vectors with the largest inner product, in steps of 1/256 per component, of every vector whose id is divisible by 50."""
    finite = "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    vectors = table(spark, tables_dir, "embeddings").where(finite).select("vec_id", steps.alias("vector"))
    return exact_search.top_k(vectors, vectors.where("vec_id % 50 = 0"), 5)

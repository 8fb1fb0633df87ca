"""From raw documents to packed training sequences, in stages that are each written before the next one starts.

A stage takes (spark, docs, sf_dir): the documents its predecessor kept and the folder
of the other input tables. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from debtcast.llm.mixing import mix
from debtcast.llm.near_duplicates import near_duplicates
from debtcast.llm.packing import pack
from debtcast.llm.queries import vocabulary
from debtcast.llm.storage import stored, table
from debtcast.llm.surrogates import replace_personal_data, secret_key
from debtcast.llm.toxicity import toxicity, train


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity score below 0.5."""
    model = train(docs, table(spark, sf_dir, "labels"))
    # The documents travel in a column of their own, so the model's columns overwrite none of theirs.
    scored = toxicity(docs.select("doc_id", "text", F.struct(*docs.columns).alias("__document")), model, threshold=0.5)
    return scored.where("predicted = 0").select("__document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 per cent of its five-word shingles."""
    # Ids may be missing or repeated, so rows are told apart by a key of their own, stored to stay the same.
    keyed = stored(docs.withColumn("__row", F.monotonically_increasing_id()), "keyed-documents")
    found = near_duplicates(keyed.select(F.col("__row").alias("doc_id"), "text"), words=5, percent=80)
    gone = found.where("not kept").select(F.col("doc_id").alias("__row"))
    return keyed.join(gone, "__row", "left_anti").select(*docs.columns)


def replace_private(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with surrogates for personal data."""
    replaced = replace_personal_data(docs, secret_key())
    return replaced.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix takes it."""
    # Only a key of each row is ranked; texts are joined once. The key is stored to stay the same.
    keyed = stored(docs.withColumn("__row", F.monotonically_increasing_id()), "keyed-documents")
    taken = mix(keyed, carried=["__row"]).where("copies > 0").select("__row", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return keyed.join(taken, "__row").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's place in sequences of 1,024 tokens."""
    return pack(docs, vocabulary("byte_bpe_50k"), 1024, end_id=2)


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("personal data", replace_private),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

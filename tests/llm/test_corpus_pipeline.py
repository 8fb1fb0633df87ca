"""Pipeline stages on made-up documents whose ids are missing or repeated."""

from collections import Counter

import corpus_pipeline
from tests.llm.test_corpus_operators import text

SCHEMA = "doc_id long, text string, source string"


def test_one_document_of_each_near_duplicate_group_stays(spark):
    rows = [(1, text(1, 80), "a")] * 3 + [(None, text(1, 80), "a")] * 2 + [(None, text(2, 80), "a")] * 2 + [(1, text(3, 80), "a"), (2, text(4, 80), "b")]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, SCHEMA).repartition(4), "").collect()
    assert sorted(r.text for r in kept) == sorted(text(i, 80) for i in (1, 2, 3, 4))


def test_mix_takes_rows_whose_ids_are_missing_or_repeated(spark):
    ids = {"a": lambda i: i, "b": lambda i: None, "c": lambda i: 1000 + i // 20}
    rows = [(ids[source](i), text(i, 20), source) for source in ids for i in range(200)]
    taken = Counter(r.source for r in corpus_pipeline.mix_sources(spark, spark.createDataFrame(rows, SCHEMA), "").collect())
    # 900 documents' worth is wanted by weights of 5, 2 and 1; the first source gives at most twice its size.
    assert all(abs(taken[source] - wanted) <= 1 for source, wanted in {"a": 400, "b": 1000 / 3, "c": 500 / 3}.items())


def test_stages_return_the_columns_they_were_given(spark):
    # Made-up documents with columns named like those of the operators.
    rows = [(i, text(i, 40), "a", i, -i, 5) for i in range(60)]
    docs = spark.createDataFrame(rows, SCHEMA + ", score int, predicted int, n_chars long")
    kept = corpus_pipeline.replace_private(spark, docs, "")
    taken = corpus_pipeline.mix_sources(spark, kept, "")
    assert kept.columns == taken.columns == docs.columns
    assert {(r.doc_id, r.score, r.predicted) for r in taken.collect()} <= {(i, i, -i) for i in range(60)}


def test_toxicity_stage_overwrites_no_column(spark, tmp_path):
    # Made-up insults stand for toxic wording.
    rows = [(i, text(i, 60) + (" grumblefool snotwurz" if i % 4 == 0 else ""), "a", i + 7) for i in range(400)]
    docs = spark.createDataFrame(rows, SCHEMA + ", score int")
    docs.selectExpr("doc_id", "int(doc_id % 4 = 0) toxic").write.parquet(str(tmp_path / "labels.parquet"))
    kept = corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).collect()
    assert len(kept) >= 290 and all(r.score == r.doc_id + 7 for r in kept) and sum(r.doc_id % 4 == 0 for r in kept) <= 5

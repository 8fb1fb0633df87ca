"""The Merkle manifest against a tree built row by row."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from debtcast.llm import manifest as m

SCHEMA = "doc_id long, text string, source string, siblings int"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, text) -> str:
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, text)])


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and each leaf's siblings level by level."""
    paths, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for own in run:
                for i in below[own]:
                    paths[i].append("".join(nodes[j] for j in run if j != own))
        nodes, below = [digest(*[nodes[j] for j in run]) for run in runs], [[i for j in run for i in below[j]] for run in runs]
    return nodes[0], paths


def built(docs):
    return m.manifest(docs, F.col("source"), F.col("doc_id"), m.record_digest(F.col("doc_id"), F.col("text")), keep=["doc_id"])


@pytest.fixture(scope="module")
def rows():
    """One large source, one of a single row, a null source, a null and a repeated id, a null, an empty and a non-ASCII text."""
    many = [(i, f"text {i}", "big", 1) for i in range(800)]
    return [*many, (7, "text 7", "big", 1), (None, "no id", "big", 1), (900, None, "ä", 1), (901, "", None, 1), (902, "漢字", None, 1)]


def test_manifest_equals_a_tree_built_row_by_row(spark, rows):
    sources = defaultdict(list)
    for doc_id, text, source, _ in rows:
        sources[source].append((-1 if doc_id is None else doc_id, leaf(doc_id, text)))
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([d for _, d in sorted(sources[s])]) for s in order}
    root, above = tree([trees[s][0] for s in order])
    expected = [
        (d, trees[s][0], root, digest("".join(path + up)))
        for s, up in zip(order, above) for (_, d), path in zip(sorted(sources[s]), trees[s][1])
    ]
    found = built(spark.createDataFrame(rows, SCHEMA).repartition(7))
    found = found.select("leaf", "subroot", "root", m.proof_digest(F.col("siblings")), m.folded_root(F.col("leaf"), F.col("siblings")).alias("folded")).collect()
    assert sorted(tuple(r)[:4] for r in found) == sorted(expected)
    assert {r.folded for r in found} == {root}


def test_a_changed_row_leads_to_another_root(spark, rows):
    proofs = built(spark.createDataFrame(rows, SCHEMA))
    changed = proofs.select(F.col("root") == m.folded_root(m.record_digest(F.col("doc_id"), F.lit("changed")), F.col("siblings"))).distinct().collect()
    assert [r[0] for r in changed] == [False]


def test_one_row_and_no_rows(spark):
    one = built(spark.createDataFrame([(1, "a", "s", 1)], SCHEMA)).collect()
    assert [(r.leaf, r.subroot, r.root, r.siblings) for r in one] == [(leaf(1, "a"),) * 3 + ([],)]
    assert built(spark.createDataFrame([], SCHEMA)).count() == 0

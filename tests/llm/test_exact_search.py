"""Exact search against all inner products."""

import numpy as np
import pytest

from debtcast.llm import exact_search

SCHEMA = "vec_id long, vector array<long>, score int"


def expected(rows, asking, k):
    usable = {i: v for i, v, _ in sorted(rows, key=lambda r: str(r[1]), reverse=True) if i is not None and v and None not in v and max(map(abs, v)) <= 2**20}
    out = []
    for query in asking:
        if query in usable:
            scores = [(-sum(a * b for a, b in zip(v, usable[query])), i) for i, v in usable.items() if i != query and len(v) == len(usable[query])]
            out += [(query, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [40, 16_384])
@pytest.mark.parametrize("spread", [3, 120, 2**19])
def test_search_equals_brute_force(spark, monkeypatch, block, spread):
    """Small spreads have many equal scores; one vector is very common, some are unusable or of another length."""
    monkeypatch.setattr(exact_search, "BLOCK", block)
    r = np.random.RandomState(spread % 1000)
    rows = [(i, [int(x) for x in r.randint(-spread, spread + 1, 12)], 0) for i in range(400)]
    rows += [(1000 + i, rows[5][1], 0) for i in range(150)] + [(2000, [0] * 12, 0), (2001, [1, 2, 3], 0), (2002, [3, 2, 1], 0)]
    rows += [(3000, None, 0), (3001, [], 0), (3002, [None, 1], 0), (3003, [2**40] * 12, 0), (None, [1] * 12, 0), rows[7]]
    table = spark.createDataFrame(rows, SCHEMA).repartition(6)
    asking = [*range(0, 400, 50), 1003, 2000, 2001, 3000, 3003]
    found = exact_search.top_k(table, table.where(table.vec_id.isin(asking)), 5).collect()
    assert sorted(tuple(x) for x in found) == expected(rows, asking, 5)


def test_no_vectors(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert exact_search.top_k(nothing, nothing, 5).count() == 0

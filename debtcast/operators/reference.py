"""Reference SQL of the jobs whose result plain SQL can state.

Each ``<job>.sql`` file beside the operator modules, and each entry of
``REFERENCE_SQL`` in ``assumption_sql`` and ``forecast_sql``, computes the job's result in DuckDB over
views named like the input tables. Tests compare the Spark jobs with them
on small table sets.
"""

from __future__ import annotations

import os

from debtcast.operators import assumption_sql, forecast_sql

_HERE = os.path.dirname(__file__)


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text, for every ``.sql`` file in this folder."""
    out = {}
    for name in sorted(os.listdir(_HERE)):
        if name.endswith(".sql"):
            with open(os.path.join(_HERE, name), encoding="utf-8") as f:
                out[name[:-4]] = f.read()
    out.update(assumption_sql.REFERENCE_SQL)
    out.update(forecast_sql.REFERENCE_SQL)
    return dict(sorted(out.items()))

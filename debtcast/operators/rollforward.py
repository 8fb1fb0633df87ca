"""Balance roll-forward: three debt stocks carried month by month.

Per scenario and month, from the opening stocks:

    interest_b   = stock_b * (rate_b / 12)
    redemption_b = stock_short for SHORT, stock_b * decay_b for NB and TIPS
    gfn          = deficit + sum(interest_b) + other + sum(redemption_b)
    next stock_b = stock_b - redemption_b + share_b * gfn

Each month depends on the previous one through all three stocks, so no window
aggregate expresses it. Instead each scenario is one row with an array of months, which
Spark's ``aggregate`` function folds in the JVM. The fold only carries the opening stocks;
every other column is a plain projection of the exploded result. Several runs that differ
in their rates share one fold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

B3 = ("short", "nb", "tips")

TRACE_COLUMNS = (
    "scenario_id",
    "date",
    "stock_short",
    "stock_nb",
    "stock_tips",
    "interest_short",
    "interest_nb",
    "interest_tips",
    "interest_total",
    "other_interest",
    "shares_short",
    "shares_nb",
    "shares_tips",
    "gfn",
    "redemptions_short",
    "redemptions_nb",
    "redemptions_tips",
    "redemptions_total",
)


def _month(stock: dict[str, Column], x) -> dict[str, Column]:
    """One month of the recurrence from opening stocks and that month's drivers."""
    interest = {b: stock[b] * (x[f"r_{b}"] / F.lit(12.0)) for b in B3}
    redeem = {
        "short": stock["short"],
        "nb": stock["nb"] * x["decay_nb"],
        "tips": stock["tips"] * x["decay_tips"],
    }
    deficit = F.coalesce(x["deficit"], F.lit(0.0))
    other = F.coalesce(x["other"], F.lit(0.0))
    interest_total = interest["short"] + interest["nb"] + interest["tips"]
    redemptions_total = redeem["short"] + redeem["nb"] + redeem["tips"]
    gfn = deficit + interest_total + other + redemptions_total
    nxt = {b: stock[b] - redeem[b] + x[f"s_{b}"] * gfn for b in B3}
    return {
        "interest": interest,
        "redeem": redeem,
        "interest_total": interest_total,
        "redemptions_total": redemptions_total,
        "other": other,
        "gfn": gfn,
        "next": nxt,
    }


#: Months that one step of the outer fold carries forward.
SPAN = 48


def _at_rates(x, shock: float) -> dict:
    """A month's drivers with all annual rates moved by ``shock``."""
    return {name: x[name] for name in ("decay_nb", "decay_tips", "deficit", "other", *[f"s_{b}" for b in B3])} | {f"r_{b}": x[f"r_{b}"] + F.lit(shock) for b in B3}


def _opened(shocks: tuple[float, ...]) -> Column:
    """Opening stocks of every month of ``steps``, one struct per run.

    A fold that appends to one long array copies it every month. This one carries ``SPAN`` months
    at a time and appends their short arrays, so long horizons stay cheap.
    """
    runs = range(len(shocks))
    state = "struct<" + ",".join(f"run{n}:struct<short:double,nb:double,tips:double>" for n in runs) + ">"
    nothing = F.array().cast(f"array<{state}>")
    first = F.struct(*[F.struct(*[F.col(f"stock_{b}").alias(b) for b in B3]).alias(f"run{n}") for n in runs])

    def month(acc, x):
        now = acc["now"]
        following = []
        for n, shock in enumerate(shocks):
            stocks = _month({b: now[f"run{n}"][b] for b in B3}, _at_rates(x, shock))["next"]
            following.append(F.struct(*[stocks[b].alias(b) for b in B3]).alias(f"run{n}"))
        return F.struct(F.struct(*following).alias("now"), F.array_append(acc["opened"], now).alias("opened"))

    def span(acc, start):
        return F.aggregate(
            F.slice("steps", start, SPAN), F.struct(acc["now"].alias("now"), nothing.alias("opened")), month,
            lambda done: F.struct(done["now"].alias("now"), F.array_append(acc["spans"], done["opened"]).alias("spans")),
        )

    starts = F.sequence(F.lit(1), F.size("steps"), F.lit(SPAN))
    return F.aggregate(starts, F.struct(first.alias("now"), F.array().cast(f"array<array<{state}>>").alias("spans")), span, lambda done: F.flatten(done["spans"]))


def traced(drivers: DataFrame, shocks: tuple[float, ...] = (0.0,)) -> DataFrame:
    """The months of scenarios in rows: scenario_id, the columns of ``drivers`` but steps, ``x`` (the month's drivers) and ``o`` (its opening stocks per run).

    ``drivers`` has per scenario the opening ``stock_*`` and ``steps``, an array of months in order. All runs
    share one pass over the months and differ by what ``shocks`` add to the annual rates.
    """
    kept = [name for name in drivers.columns if name != "steps" and not name.startswith("stock_")]
    both = drivers.select(*kept, F.arrays_zip(F.col("steps").alias("x"), _opened(shocks).alias("o")).alias("_z"))
    return both.select(*kept, F.inline("_z"))


def trace_columns(run: int = 0, shock: float = 0.0) -> dict[str, Column]:
    """The columns of a trace, but its scenario, for one run of :func:`traced`."""
    x, stock = F.col("x"), {b: F.col("o")[f"run{run}"][b] for b in B3}
    month = _month(stock, _at_rates(x, shock))
    return {
        "date": x["date"],
        **{f"stock_{b}": stock[b] for b in B3},
        **{f"interest_{b}": month["interest"][b] for b in B3},
        "interest_total": month["interest_total"],
        "other_interest": month["other"],
        **{f"shares_{b}": x[f"s_{b}"] for b in B3},
        "gfn": month["gfn"],
        **{f"redemptions_{b}": month["redeem"][b] for b in B3},
        "redemptions_total": month["redemptions_total"],
    }

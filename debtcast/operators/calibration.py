"""Calibration: rescaling history, opening balances and fitting issuance shares.

The fit solves, per scenario, a least-squares problem in three shares that
sum to 1 and lie in boxes. Its data are six cross-products, three moments
and a few counts per scenario, gathered by one grouped aggregate; the
optimum is then picked from a fixed list of closed-form candidates with
column expressions, so the whole fit stays inside Spark's JVM operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from debtcast.functions.calendar import month_start
from debtcast.functions.values import is_finite
from debtcast.operators.curves import DEFAULT_MIX

WINDOW_MONTHS = 48
TIP_CAP = 0.20
# Share bounds of the fit: (low, high) for short, nb, tips.
SHARE_BOUNDS = ((0.05, 0.60), (0.05, 0.85), (0.0, TIP_CAP))
SHARE_SUM_TOLERANCE = 1e-3
B3 = ("short", "nb", "tips")


def latest_snapshot(stocks: DataFrame) -> DataFrame:
    """Each portfolio's newest bucket snapshot (a partial aggregate, no window)."""
    best = stocks.groupBy("portfolio_id").agg(
        F.max_by(F.struct("record_date", "stock_short", "stock_nb", "stock_tips"), "record_date").alias("s")
    )
    return best.select(
        "portfolio_id",
        F.col("s.record_date").alias("record_date"),
        F.col("s.stock_short").alias("stock_short"),
        F.col("s.stock_nb").alias("stock_nb"),
        F.col("s.stock_tips").alias("stock_tips"),
    )


def opening_mix(norm: DataFrame, stocks: DataFrame) -> DataFrame:
    """Each bucket's share of the portfolio's latest snapshot; the default mix if not positive."""
    c = F.col
    t = norm.select("scenario_id", "portfolio_id").join(latest_snapshot(stocks), "portfolio_id")
    total = c("stock_short") + c("stock_nb") + c("stock_tips")
    return t.select(
        "scenario_id",
        *[
            F.when(total > 0, c(f"stock_{b}") / total).otherwise(F.lit(d)).alias(f"share_{b}")
            for b, d in zip(B3, DEFAULT_MIX)
        ],
    )


def calibration_rescale(norm: DataFrame, fy_totals: DataFrame, stocks: DataFrame, target: DataFrame) -> DataFrame:
    """Factor that makes the target rate reproduce the portfolio's latest fiscal-year interest.

    I is the latest fiscal year's total (OTHER included, partial years as
    they are), S the mean total stock over snapshots dated in the calendar
    year with that number. factor = I / (r S), implied_rate = I / S; S = 0
    gives 1 and 0, no snapshots give nulls.
    """
    c = F.col
    latest = fy_totals.groupBy("portfolio_id").agg(
        F.max_by(F.struct("fiscal_year", "interest"), "fiscal_year").alias("l")
    ).select("portfolio_id", c("l.fiscal_year").alias("fiscal_year"), c("l.interest").alias("interest"))
    means = (
        stocks.join(latest.select("portfolio_id", "fiscal_year"), "portfolio_id")
        .where(F.year("record_date") == c("fiscal_year"))
        .groupBy("portfolio_id")
        .agg(F.avg(c("stock_short") + c("stock_nb") + c("stock_tips")).alias("mean_stock"))
    )
    t = (
        norm.select("scenario_id", "portfolio_id")
        .join(latest, "portfolio_id")
        .join(means, "portfolio_id", "left")
        .join(target, "scenario_id")
    )
    s = c("mean_stock")
    factor = F.when(s.isNull(), F.lit(None).cast("double")).when(s == 0, F.lit(1.0)).otherwise(
        c("interest") / (c("r_target") * s)
    )
    implied = F.when(s.isNull(), F.lit(None).cast("double")).when(s == 0, F.lit(0.0)).otherwise(c("interest") / s)
    return t.select(
        "scenario_id", "portfolio_id", "fiscal_year", "interest", "mean_stock", "r_target",
        factor.alias("factor"), implied.alias("implied_rate"),
    )


def scaled_stocks(norm: DataFrame, rescale: DataFrame, stocks: DataFrame) -> DataFrame:
    """Every snapshot of the scenario's portfolio times its rescale factor."""
    c = F.col
    t = rescale.select("scenario_id", "portfolio_id", "factor").join(stocks, "portfolio_id")
    return t.select(
        "scenario_id", "record_date", *[(c(f"stock_{b}") * c("factor")).alias(f"stock_{b}") for b in B3]
    )


def opening_balances(rescale: DataFrame, stocks: DataFrame) -> DataFrame:
    """The portfolio's latest snapshot times the scenario's rescale factor."""
    c = F.col
    t = rescale.select("scenario_id", "portfolio_id", "factor").join(latest_snapshot(stocks), "portfolio_id")
    return t.select(
        "scenario_id", "record_date", *[(c(f"stock_{b}") * c("factor")).alias(f"stock_{b}") for b in B3]
    )


def calibration_matrix(
    norm: DataFrame, rescale: DataFrame, marketable: DataFrame, stocks: DataFrame, window_months: int = WINDOW_MONTHS
) -> DataFrame:
    """Design matrix ``y ~ x_short + x_nb + x_tips`` per scenario.

    Months where the portfolio has both marketable interest and a snapshot
    are matched; the latest ``window_months`` matched months are kept. The
    matching and ranking run per portfolio (a portfolio's months are bounded
    by the record span), then scenarios join their portfolio's window.
    x_b = stock_b * factor * rate_b / 12.
    """
    c = F.col
    snaps = stocks.select(
        "portfolio_id", month_start(c("record_date")).alias("date"), "record_date", *[f"stock_{b}" for b in B3]
    )
    matched = marketable.join(snaps, ["portfolio_id", "date"])
    w = Window.partitionBy("portfolio_id").orderBy(c("date").desc(), c("record_date").desc())
    recent = matched.withColumn("_rank", F.row_number().over(w)).where(c("_rank") <= window_months)
    scen = (
        norm.where(c("rate_short").isNotNull() & c("rate_nb").isNotNull() & c("rate_tips").isNotNull())
        .select("scenario_id", "portfolio_id", "rate_short", "rate_nb", "rate_tips")
        .join(rescale.where(c("factor").isNotNull()).select("scenario_id", "factor"), "scenario_id")
    )
    t = scen.join(recent, "portfolio_id")
    return t.select(
        "scenario_id",
        "date",
        "y",
        *[(c(f"stock_{b}") * c("factor") * c(f"rate_{b}") / F.lit(12.0)).alias(f"x_{b}") for b in B3],
    )


def matrix_check(norm: DataFrame, matrix: DataFrame) -> DataFrame:
    """Per valid scenario with constant rates: rows, finiteness and NB variance of its matrix."""
    c = F.col
    finite = is_finite(c("y")) & is_finite(c("x_short")) & is_finite(c("x_nb")) & is_finite(c("x_tips"))
    stats = matrix.groupBy("scenario_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~finite).alias("n_bad"),
        F.var_samp("x_nb").alias("nb_variance"),
    )
    scen = norm.where(c("rate_short").isNotNull() & c("rate_nb").isNotNull() & c("rate_tips").isNotNull())
    t = scen.select("scenario_id").join(stats, "scenario_id", "left")
    rows = F.coalesce(c("rows"), F.lit(0)).cast("long")
    finite_all = F.coalesce(c("n_bad"), F.lit(0)) == 0
    nb_var = F.when(rows >= 2, c("nb_variance"))
    passed = (rows > 0) & finite_all & F.coalesce(nb_var > 0, F.lit(False))
    return t.select("scenario_id", rows.alias("rows"), finite_all.alias("finite"), nb_var.alias("nb_variance"), passed.alias("passed"))


def matrix_failures(check: DataFrame) -> DataFrame:
    """Scenarios whose matrix cannot support a fit, with the reason."""
    c = F.col
    reason = (
        F.when(c("rows") == 0, "no matched month")
        .when(~c("finite"), "non-finite value")
        .when(~F.coalesce(c("nb_variance") > 0, F.lit(False)), "no variation in NB exposure")
    )
    return check.where(~c("passed")).select("scenario_id", reason.alias("reason"))


def best_shares(squares: str, products: str, tip_cap: float = TIP_CAP) -> F.Column:
    """The shares (short, nb, tips) that minimize the scaled squared error, from X'X and X'y.

    ``squares`` and ``products`` name array columns. The feasible shares form a polygon, so the optimum
    is the stationary point inside, or lies on one of the six edges where a share is at a
    bound. On an edge the error is a parabola, minimized and clamped to the edge, whose ends are also tried.
    """
    g, v = squares, products
    low, high = [[bound[side] for bound in (*SHARE_BOUNDS[:2], (0.0, tip_cap))] for side in (0, 1)]
    edges = []
    for i, (j, k) in enumerate(((1, 2), (0, 2), (0, 1))):
        for fixed in (low[i], high[i]):
            ends = max(low[j], 1 - fixed - high[k]), min(high[j], 1 - fixed - low[k])
            if ends[0] <= ends[1] + 1e-15:
                edges.append(f"struct({len(edges)} as n, {i} as i, {j} as j, {k} as k, {fixed!r}D as fixed, {ends[0]!r}D as a, {ends[1]!r}D as b)")
    curve = f"({g}[e.j][e.j] - 2 * {g}[e.j][e.k] + {g}[e.k][e.k])"
    slope = f"({v}[e.j] - {v}[e.k] - e.fixed * ({g}[e.i][e.j] - {g}[e.i][e.k]) - (1 - e.fixed) * ({g}[e.j][e.k] - {g}[e.k][e.k]))"
    points = f"array(greatest(least(if({curve} > 0, {slope} / {curve}, e.a), e.b), e.a), e.a, e.b)"
    share = "array(if(e.i = 0, e.fixed, p), if(e.i = 1, e.fixed, if(e.i = 0, p, 1 - e.fixed - p)), if(e.i = 2, e.fixed, 1 - e.fixed - p))"
    on_edges = f"flatten(transform(array({', '.join(edges)}), e -> transform({points}, (p, q) -> struct(3 * e.n + q + 1 as n, {share} as s))))"
    # Inside, tips follow from the other two, which leaves two equations.
    h11, h12, h22 = f"({g}[0][0] - 2 * {g}[0][2] + {g}[2][2])", f"({g}[0][1] - {g}[0][2] - {g}[1][2] + {g}[2][2])", f"({g}[1][1] - 2 * {g}[1][2] + {g}[2][2])"
    r1, r2 = f"({v}[0] - {v}[2] - {g}[0][2] + {g}[2][2])", f"({v}[1] - {v}[2] - {g}[1][2] + {g}[2][2])"
    det = f"({h11} * {h22} - {h12} * {h12})"
    solved = f"if(abs({det}) > 1e-12D * (abs({h11} * {h22}) + {h12} * {h12} + 1e-300D), array(({r1} * {h22} - {r2} * {h12}) / {det}, ({r2} * {h11} - {r1} * {h12}) / {det}), null)"
    inside = f"transform(array({solved}), s -> struct(0 as n, array(s[0], s[1], 1 - s[0] - s[1]) as s))"
    bounded = " and ".join(f"c.s[{i}] between {low[i]!r}D - 1e-12D and {high[i]!r}D + 1e-12D" for i in range(3))
    quad = " + ".join(f"c.s[{i}] * (c.s[0] * {g}[{i}][0] + c.s[1] * {g}[{i}][1] + c.s[2] * {g}[{i}][2] - 2 * {v}[{i}])" for i in range(3))
    best = f"array_min(transform(filter(concat({inside}, {on_edges}), c -> {bounded}), c -> struct({quad} as error, c.n, c.s)))"
    return F.expr(f"transform(array({best}), b -> struct(b.s[0] as short, b.s[1] as nb, b.s[2] as tips))[0]")


def fit_issuance_shares(matrix: DataFrame, tip_cap: float = TIP_CAP) -> DataFrame:
    """Bounded least-squares issuance shares per scenario.

    Minimizes sum(((y - s.x) / c)^2), c = max |y| (1 when 0), with shares
    in their boxes summing to 1. ``objective_rss`` is that scaled minimum
    and ``r2`` uses unscaled RSS and TSS, both recomputed from residuals to
    avoid cancellation; ``r2_mixed_scale`` = 1 - objective_rss / TSS.
    """
    c = F.col
    scale = matrix.groupBy("scenario_id").agg(F.max(F.abs(c("y"))).alias("_c"))
    scale = scale.withColumn("scale", F.when(c("_c") > 0, c("_c")).otherwise(F.lit(1.0))).drop("_c")
    m = matrix.join(scale, "scenario_id")
    xs = [c(f"x_{b}") / c("scale") for b in B3]
    ys = c("y") / c("scale")
    aggs = [F.sum(xs[i] * xs[j]).alias(f"g{i}{j}") for i in range(3) for j in range(i, 3)]
    aggs += [F.sum(xs[i] * ys).alias(f"c{i}") for i in range(3)]
    aggs += [F.count(F.lit(1)).alias("n"), F.first("scale").alias("scale")]
    moments = m.groupBy("scenario_id").agg(*aggs)
    squares = F.array(*[F.array(*[c(f"g{min(i, j)}{max(i, j)}") for j in range(3)]) for i in range(3)])
    moments = moments.select("scenario_id", "n", "scale", squares.alias("squares"), F.array("c0", "c1", "c2").alias("products"))
    shares = moments.select("scenario_id", "n", "scale", best_shares("squares", "products", tip_cap).alias("best")).select(
        "scenario_id", "n", "scale", *[c(f"best.{b}").alias(f"share_{b}") for b in B3]
    )
    resid = c("y") - (c("share_short") * c("x_short") + c("share_nb") * c("x_nb") + c("share_tips") * c("x_tips"))
    fitted = matrix.join(shares, "scenario_id")
    w = Window.partitionBy("scenario_id")
    fitted = fitted.withColumn("_ybar", F.avg("y").over(w))
    stats = fitted.groupBy("scenario_id").agg(
        F.sum(resid * resid).alias("rss"),
        F.sum((c("y") - c("_ybar")) * (c("y") - c("_ybar"))).alias("tss"),
        F.first("scale").alias("scale"),
        F.first("n").alias("n"),
        *[F.first(f"share_{b}").alias(f"share_{b}") for b in B3],
    )
    objective = c("rss") / (c("scale") * c("scale"))
    return stats.select(
        "scenario_id",
        *[f"share_{b}" for b in B3],
        F.lit(tip_cap).alias("tip_cap"),
        c("n").cast("int").alias("window_months"),
        objective.alias("objective_rss"),
        F.when(c("tss") != 0, F.lit(1.0) - c("rss") / c("tss")).alias("r2"),
        F.when(c("tss") != 0, F.lit(1.0) - objective / c("tss")).alias("r2_mixed_scale"),
    )


def fitted_share_check(norm: DataFrame, fit: DataFrame) -> DataFrame:
    """Fitted shares lie in [0, 1] and sum to 1 within 1e-3; a scenario without a fit fails."""
    c = F.col
    fits = fit.select("scenario_id", F.lit(True).alias("_fitted"), *[f"share_{b}" for b in B3])
    t = norm.select("scenario_id").join(fits, "scenario_id", "left")
    s = [c(f"share_{b}") for b in B3]
    in_range = F.lit(True)
    for x in s:
        in_range = in_range & is_finite(x) & (x >= 0) & (x <= 1)
    sums = F.abs(s[0] + s[1] + s[2] - F.lit(1.0)) <= F.lit(SHARE_SUM_TOLERANCE)
    missing = c("_fitted").isNull()
    return t.select(
        "scenario_id",
        F.coalesce(in_range & sums, F.lit(False)).alias("passed"),
        F.when(missing, F.lit("missing")).alias("note"),
    )


"""Quality rules on text statistics: base rules, then robust multivariate outliers.

Everything here is a DataFrame expression or aggregate. Per language and source,
a minimum-covariance-determinant estimate finds the centre and spread of the
transformed statistics from the most concentrated three quarters of the documents;
a document far from the centre in Mahalanobis distance is rejected. Documents of a
small source are judged by the estimate over their language, and those of a small
language by the one over all documents. Each estimation
step is one grouped aggregate over the small table of statistics, which combines
inside tasks first, so a hot source needs no special care.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from debtcast.llm.storage import stored

#: ASCII white space, and the characters that count as symbols.
BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "[#*$%&|<>]"
#: A text may have up to 16 million words.
POSITION_BITS = 24
GROUP = ["lang", "source"]
#: Share of a group's documents that the estimate rests on, and the number of concentration steps.
CORE, STEPS = 0.75, 4
#: Smaller groups have no estimate of their own; the next wider one judges their documents.
FEWEST = 50
#: Up to so many groups, their estimates are copied to every task instead of dealing the documents by group.
COPIED_GROUPS = 100_000
#: Squared distances beyond this are outliers: the upper 1e-6 point of chi-square with 4 degrees of freedom.
FAR = 33.4
#: The core's covariance is too small by this factor when data are normal (4 dimensions, core of 0.75).
CONSISTENCY = 1.62
#: Spread that every statistic has at least, so that a constant one rejects no one for a trifle.
LEAST_VARIANCE = 0.0025


def covered(starts: Column) -> Column:
    """Words covered by the 3-word windows that start at these ascending positions."""
    return F.aggregate(
        starts,
        F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
        lambda acc, i: F.struct((acc.n + F.least(F.lit(3), i - acc["last"])).alias("n"), i.alias("last")),
        lambda acc: acc.n,
    )


def with_repeated_words(rows: DataFrame) -> DataFrame:
    """Adds n_repeat_words: words of ``w`` inside 3-word windows that occur at least twice in it.

    The array is laid out as one long per word: the leading bits of the hash of the window
    that starts there, then its position. Sorting brings equal windows side by side; their
    words are compared, so a hash that meets another by chance counts for nothing. Each
    step is a column of its own, which keeps it from being computed once per element.
    """
    position = (1 << POSITION_BITS) - 1
    word = lambda i, k: F.get("w", i + k)
    window = lambda x, i: F.xxhash64(x, word(i, 1), word(i, 2)).bitwiseAND(~position).bitwiseOR(i.cast("long"))
    rows = rows.withColumn("keys", F.sort_array(F.transform("w", window)))
    like = lambda x, i: x.bitwiseXOR(F.get("keys", i)).between(0, position)
    alike = F.filter("keys", lambda x, i: F.coalesce(like(x, i + 1), F.lit(False)) | F.coalesce(like(x, i - 1), F.lit(False)))
    rows = rows.withColumn("at", F.transform(alike, lambda x: x.bitwiseAND(position).cast("int")))
    same = lambda i, j: F.coalesce((word(i, 0) == word(j, 0)) & (word(i, 1) == word(j, 1)) & (word(i, 2) == word(j, 2)), F.lit(False))
    starts = F.sort_array(F.filter("at", lambda x, i: same(x, F.get("at", i + 1)) | same(x, F.get("at", i - 1))))
    return rows.withColumn("n_repeat_words", covered(starts)).drop("keys", "at")


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words of whole texts (null: no words)."""
    text = F.coalesce("text", F.lit(""))
    spaced = reduce(lambda t, c: F.replace(t, F.lit(c), F.lit(" ")), BLANKS[1:], text)
    rows = docs.select(
        "doc_id", "lang", "source",
        F.array_remove(F.split(spaced, " "), "").alias("w"),
        F.filter(F.split(text, "\n"), lambda x: F.ltrim(x, F.lit(BLANKS)) != "").alias("lines"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
    )
    return with_repeated_words(rows).select(
        "doc_id", "lang", "source",
        F.size("w").cast("long").alias("n_words"),
        F.length(F.array_join("w", "")).cast("long").alias("word_chars"),
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.col("n_repeat_words").cast("long"),
    )


def transformed(stats: DataFrame) -> DataFrame:
    """The statistics with the vector x0..x3: log word length, and square roots of the shares of symbols, repeated lines and repeated words."""
    words = F.greatest("n_words", F.lit(1))
    chars = F.greatest("word_chars", F.lit(1))
    vector = (
        F.log(chars / words), F.sqrt(F.col("n_symbols") / chars), F.sqrt(F.col("n_dup_lines") / words), F.sqrt(F.col("n_repeat_words") / words)
    )
    return stats.select("*", *(v.alias(f"x{i}") for i, v in enumerate(vector)))


def pool(level: int) -> Column:
    """Key of the documents that share the first ``level`` columns of ``GROUP``; level 0 is all documents."""
    return F.struct(F.lit(level).alias("level"), *(F.when(F.lit(i < level), F.col(c)).alias(c) for i, c in enumerate(GROUP)))


def pools() -> Column:
    """One row (g) for every pool that a document belongs to."""
    return F.explode(F.array(*(pool(level) for level in range(len(GROUP) + 1)))).alias("g")


def judges(vectors: DataFrame, passing: DataFrame) -> DataFrame:
    """For each group (own), the narrowest pool (g) with ``FEWEST`` passing documents, or that of all documents."""
    large = passing.select(pools()).groupBy("g").agg(F.count("*").alias("n")).where((F.col("n") >= FEWEST) | (F.col("g.level") == 0))
    groups = vectors.select(*GROUP).distinct().select(pool(len(GROUP)).alias("own"), pools())
    return groups.join(large, "g").groupBy("own").agg(F.max_by("g", "g.level").alias("g"))


def cholesky(c: dict[tuple[int, int], Column], size: int) -> list[tuple[str, Column]]:
    """Lower triangular factor of a covariance matrix, entry by entry, as named columns l<i><j> and their values in order."""
    out: list[tuple[str, Column]] = []
    for i in range(size):
        for j in range(i + 1):
            rest = reduce(lambda a, k: a - F.col(f"l{i}{k}") * F.col(f"l{j}{k}"), range(j), c[i, j])
            out.append((f"l{i}{j}", F.sqrt(F.greatest(rest, F.lit(1e-9))) if i == j else rest / F.col(f"l{j}{j}")))
    return out


def distance(size: int) -> Column:
    """Squared Mahalanobis distance of x from the group's centre m, by forward substitution with the factor l."""
    solved: list[Column] = []
    for i in range(size):
        rest = reduce(lambda a, k: a - F.col(f"l{i}{k}") * solved[k], range(i), F.col(f"x{i}") - F.col(f"m{i}"))
        solved.append(rest / F.col(f"l{i}{i}"))
    return reduce(lambda a, z: a + z * z, solved, F.lit(0.0))


def robust_estimates(vectors: DataFrame, few: bool, size: int = 4) -> DataFrame:
    """Per pool (g): its centre m<i> and covariance factor l<i><j>.

    Starts from medians and quartile ranges. Each step keeps the ``CORE`` share of documents
    nearest to the last centre and takes their mean and covariance. ``few`` pools are copied to every task.
    """
    dims = range(size)
    side = F.broadcast if few else lambda t: t
    pairs = [(i, j) for i in dims for j in range(i + 1)]
    cut = [F.percentile_approx(f"x{i}", [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i in dims]
    start = vectors.groupBy("g").agg(*cut)
    spread = lambda i: F.greatest((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349, F.lit(LEAST_VARIANCE**0.5))
    estimate = start.select(
        "g", *(F.col(f"q{i}")[1].alias(f"m{i}") for i in dims),
        *((spread(i) if i == j else F.lit(0.0)).alias(f"l{i}{j}") for i, j in pairs),
    )
    estimate = stored(estimate, "outlier-estimate")
    for _ in range(STEPS):
        near = vectors.join(side(estimate), "g").withColumn("d", distance(size))
        limit = stored(near.groupBy("g").agg(F.percentile_approx("d", CORE, 1000).alias("limit")), "outlier-limit")
        core = near.join(side(limit), "g").where("d <= limit")
        moments = core.groupBy("g").agg(
            *(F.avg(f"x{i}").alias(f"m{i}") for i in dims),
            *(F.covar_pop(f"x{i}", f"x{j}").alias(f"c{i}{j}") for i, j in pairs),
        )
        entries = {(i, j): CONSISTENCY * F.col(f"c{i}{j}") + (LEAST_VARIANCE if i == j else 0.0) for i, j in pairs}
        for name, value in cholesky(entries, size):
            moments = moments.withColumn(name, value)
        estimate = stored(moments.select("g", *(f"m{i}" for i in dims), *(f"l{i}{j}" for i, j in pairs)), "outlier-estimate")
    return estimate


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Base rules and outlier verdict for every document.

    ``docs`` needs ``doc_id``, ``text``, ``lang`` and ``source``; other columns are ignored. Returns
    one row per input row: doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed (under 50 words, or over half of them in repeated 3-word
    windows), kept. Null and empty texts have no words and fail the base rules. Null
    languages and sources form groups like any other value. The estimates cover the
    documents that pass the base rules. A group with under ``FEWEST`` of them is judged by its
    language's estimate, or where that has too few as well, by the one over all documents.
    """
    stats = stored(text_statistics(docs), "text-statistics")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    vectors = transformed(stats.withColumn("base_failed", failed))
    passing = vectors.where(~F.col("base_failed"))
    judge = stored(judges(vectors, passing), "outlier-judges")
    few = judge.count() <= COPIED_GROUPS
    judge = F.broadcast(judge) if few else judge
    members = passing.select(pools(), "x0", "x1", "x2", "x3").join(judge.select("g").distinct(), "g", "left_semi")
    estimate = robust_estimates(stored(members, "outlier-members"), few)
    judged = vectors.withColumn("own", pool(len(GROUP))).join(judge, "own", "left").join(F.broadcast(estimate) if few else estimate, "g", "left")
    judged = judged.withColumn("far", F.coalesce(distance(4) > FAR, F.lit(False)))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & ~F.col("far")).alias("kept"),
    )

"""Reject documents by fixed rules and as outliers among documents of their kind.

Word, symbol and repetition statistics of each text are turned into a vector.
For every language and source, the minimum-covariance-determinant method fits
a centre and a covariance to the three quarters of the vectors that lie
closest together; vectors at a large Mahalanobis distance from it are
rejected. Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce.llm.storage import stored

_SPACE = r"[\x20\x09-\x0D]"
WINDOW = 5

#: Pseudo-words with usual values, which steady the rates of short texts.
STEADY_WORDS, USUAL_LENGTH = 100, 6.5
#: Features, and for each the least standard deviation that counts as a real difference.
FEATURES = {"length": 0.25, "symbols": 0.05, "lines": 0.05, "repeats": 0.05}
#: Medians of the chi-squared distribution with 1 to 8 degrees of freedom.
_MEDIANS = (0.455, 1.386, 2.366, 3.357, 4.351, 5.348, 6.346, 7.344)


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the statistics of each text to the other columns of ``docs``.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines that equal
    an earlier one) and ``n_repeat_words`` (words in five-word windows that occur
    twice or more). A NULL text counts as empty.
    """
    kept = [F.col(c) for c in docs.columns if c != text_col]
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.select(
        *kept,
        F.array_remove(F.split(text, _SPACE + "+"), "").alias("_words"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        lines.alias("_lines"),
    )
    n = F.size("_words")
    starts = F.when(n >= WINDOW, F.sequence(F.lit(1), n - (WINDOW - 1))).otherwise(F.array().cast("array<int>"))
    hashed = split.select(
        *[F.col(c) for c in docs.columns if c != text_col],
        n.cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.transform(starts, lambda k: F.xxhash64(F.slice("_words", k, WINDOW))).alias("_windows"),
    )
    # Sorting brings equal windows together; only texts that have some are sorted.
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    numbered = F.transform("_windows", lambda h, k: F.struct(h.alias("h"), k.alias("k")))
    ordered = hashed.withColumn("_windows", F.when(repeats, F.array_sort(numbered)))
    same = lambda a, b: F.coalesce(F.get("_windows", a)["h"] == F.get("_windows", b)["h"], F.lit(False))
    twice = F.filter(F.transform("_windows", lambda w, k: F.when(same(k, k - 1) | same(k, k + 1), w["k"])), lambda k: k.isNotNull())
    covered = F.aggregate(
        F.array_sort(twice),
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, k: F.struct((a["n"] + F.least(F.lit(WINDOW), k + WINDOW - a["end"])).alias("n"), (k + WINDOW).alias("end")),
        lambda a: a["n"],
    )
    return ordered.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("_windows")


def quality_features() -> dict[str, Column]:
    """The vector of a document, from its statistics."""
    words = F.col("n_words") + STEADY_WORDS
    rate = lambda c: F.sqrt(F.col(c) / words)
    return {
        "length": (F.col("word_chars") + STEADY_WORDS * USUAL_LENGTH) / words,
        "symbols": rate("n_symbols"),
        "lines": rate("n_dup_lines"),
        "repeats": rate("n_repeat_words"),
    }


def robust_distances(df: DataFrame, features: dict[str, float], groups: Sequence[str], share: float = 0.75, steps: int = 3) -> DataFrame:
    """Add ``distance``, the squared robust Mahalanobis distance within the row's group.

    ``features`` maps columns to their least standard deviation, so that a
    feature that is constant within a group doesn't make the covariance singular.
    There are two starts from the median: one scales each feature by its spread within the
    group, the other by its least deviation, so that a feature spread out by many outliers
    doesn't hide them. Each step refits centre and covariance to the ``share`` of
    rows that were closest, and the start that ends with the smaller determinant is kept. Rows should be cheap to read
    again, since every step does. Group columns must not be NULL. What is known of each group is
    written first, so that Spark sees how small it is and doesn't move the rows of a large group into one task.
    """
    names = list(features)
    groups = list(groups)
    q = lambda c, p: F.percentile_approx(c, p, 1000)
    start = df.groupBy(*groups).agg(*[q(c, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias(f"_{c}") for c in names])
    at = df.join(stored(start, "robust-start"), groups)
    spread = lambda c: (F.col(f"_{c}")[2] - F.col(f"_{c}")[0]) / 1.349
    ends = []
    for scale in (spread, lambda c: F.lit(0.0)):
        parts = [((F.col(c) - F.col(f"_{c}")[1]) / (scale(c) + least)) ** 2 for c, least in features.items()]
        measured = at.select(*df.columns, sum(parts[1:], parts[0]).alias("distance"))
        for _ in range(steps):
            limits = stored(measured.groupBy(*groups).agg(q("distance", share).alias("_limit")), "robust-limit")
            near = measured.join(limits, groups).where(F.col("distance") <= F.col("_limit"))
            fits = stored(_factors(near, features, groups), "robust-fit")
            measured = _mahalanobis(df, fits, names, groups)
        ends.append(fits.withColumn("_start", F.lit(len(ends))))
    determinant = reduce(mul, [F.col(f"_l{i}_{i}") for i in range(len(names))])
    both = ends[0].unionAll(ends[1]).withColumn("_determinant", determinant)
    best = both.groupBy(*groups).agg(F.min_by(F.struct(*fits.columns), F.struct("_determinant", "_start")).alias("_fit"))
    measured = _mahalanobis(df, stored(best.select("_fit.*"), "robust-fit"), names, groups)
    middle = stored(measured.groupBy(*groups).agg(q("distance", 0.5).alias("_middle")), "robust-middle")
    scale = F.greatest(F.col("_middle") / _MEDIANS[len(names) - 1], F.lit(1.0))
    return measured.join(middle, groups).select(*df.columns, (F.col("distance") / scale).alias("distance"))


def _factors(near: DataFrame, features: dict[str, float], groups: list[str]) -> DataFrame:
    """Means and the Cholesky factor of the covariance of each group."""
    names = list(features)
    pairs = [(i, j) for i in range(len(names)) for j in range(i + 1)]
    out = near.groupBy(*groups).agg(
        *[F.avg(c).alias(f"_m{i}") for i, c in enumerate(names)],
        *[F.covar_pop(names[i], names[j]).alias(f"_s{i}_{j}") for i, j in pairs],
    )
    for i, j in pairs:
        rest = F.col(f"_s{i}_{j}") - sum((F.col(f"_l{i}_{k}") * F.col(f"_l{j}_{k}") for k in range(j)), F.lit(0.0))
        least = features[names[i]] ** 2
        out = out.withColumn(f"_l{i}_{j}", F.sqrt(F.greatest(rest, F.lit(0.0)) + least) if i == j else rest / F.col(f"_l{j}_{j}"))
    return out.drop(*[f"_s{i}_{j}" for i, j in pairs])


def _mahalanobis(df: DataFrame, fits: DataFrame, names: list[str], groups: list[str]) -> DataFrame:
    out = df.join(fits, groups)
    for i, c in enumerate(names):
        rest = F.col(c) - F.col(f"_m{i}") - sum((F.col(f"_l{i}_{k}") * F.col(f"_y{k}") for k in range(i)), F.lit(0.0))
        out = out.withColumn(f"_y{i}", rest / F.col(f"_l{i}_{i}"))
    return out.select(*df.columns, sum((F.col(f"_y{i}") ** 2 for i in range(len(names))), F.lit(0.0)).alias("distance"))


def judge_quality(docs: DataFrame, cutoff: float = 60.0, id_col: str = "doc_id", text_col: str = "text", groups: Sequence[str] = ("lang", "source")) -> DataFrame:
    """Statistics and verdict of every document.

    Returns the id column, the statistics, ``base_failed`` (fewer than 10 words,
    or over a fifth of them repeated), ``distance`` and ``kept``. Documents that
    fail the fixed rules are rejected and take no part in the fit; their
    distance is NULL. NULL languages and sources form groups of their own, and
    so do all groups, however small: a single document is its own centre. Repeated
    rows are kept, other columns ignored.
    """
    keys = [f"_g{i}" for i in range(len(groups))]
    chosen = docs.select(
        F.col(id_col).alias("_id"), F.col(text_col).alias("_text"),
        *[F.coalesce(F.concat(F.lit("="), F.col(g).cast("string")), F.lit("")).alias(k) for g, k in zip(groups, keys)],
    )
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    table = stored(text_statistics(chosen, "_text").withColumn("base_failed", failed), "text-statistics")
    passed = table.where(~F.col("base_failed")).withColumns(quality_features())
    judged = robust_distances(passed, FEATURES, keys).select(*table.columns, "distance")
    rejected = table.where("base_failed").withColumn("distance", F.lit(None).cast("double"))
    return judged.unionByName(rejected).select(
        F.col("_id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.col("distance") <= cutoff)).alias("kept"), "distance",
    )


def quality_rules_job(spark: SparkSession, root: str) -> DataFrame:
    """Judge every document below ``root``."""
    return judge_quality(spark.read.parquet(f"{root}/documents.parquet"))

"""Quality rules: reject outliers of text statistics by robust distance.

Each language and source gets its own minimum-covariance-determinant
estimate of centre and spread, so a document is compared with its like, and
junk in a group hardly moves the estimate.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rancfg.llm.storage import stored
from rancfg.llm.words import plain_words

#: Transformed statistics and the spread that is normal for any text: it keeps
#: estimates regular where a group is small or a statistic hardly varies.
FEATURES = {
    "log_words": ("ln(1 + n_words)", 1.5),
    "word_length": ("word_chars / greatest(n_words, 1)", 1.0),
    "symbols": ("ln(1 + 100 * n_symbols / greatest(word_chars, 1))", 0.7),
    "dup_lines": ("ln(1 + n_dup_lines)", 0.7),
    "repeats": ("n_repeat_words / greatest(n_words, 1)", 0.12),
}
GROUP = ("lang", "source")


def chi_square_quantile(share: float, degrees: int) -> float:
    """The value that the sum of ``degrees`` squared standard normal numbers
    stays below with the probability ``share``."""

    def above(x: float) -> float:
        total, a = (math.erfc(math.sqrt(x / 2)), 0.5) if degrees % 2 else (math.exp(-x / 2), 1.0)
        while a < degrees / 2:
            total += (x / 2) ** a * math.exp(-x / 2) / math.gamma(a + 1)
            a += 1
        return total

    low, high = 0.0, 1000.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if above(middle) > 1 - share else (low, middle)
    return high


#: Squared distance within which 99.9 % of normally distributed texts lie.
CUTOFF = chi_square_quantile(0.999, len(FEATURES))


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts of each whole text, with ``doc_id``, ``lang`` and ``source``.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (of
    ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an earlier
    one) and ``n_repeat_words`` (words inside a window of three that occurs
    more than once in the text). A NULL text has none of them.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    one = docs.select("doc_id", *GROUP, plain_words(F.col("text")).alias("w"), lines.alias("lines"), F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).alias("n_symbols"))
    windows = F.expr("if(size(w) < 3, array(), transform(sequence(0, size(w) - 3), i -> struct(xxhash64(w[i], w[i + 1], w[i + 2]) as h, i as i)))")
    two = one.select(
        "doc_id",
        *GROUP,
        F.size("w").alias("n_words"),
        F.length(F.array_join("w", "")).alias("word_chars"),
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.sort_array(windows).alias("s"),
    )
    twice = F.expr("sort_array(transform(filter(s, (e, k) -> e.h = get(s, k - 1).h or e.h = get(s, k + 1).h), e -> e.i))")
    three = two.withColumn("at", twice).drop("s")
    covered = F.expr("aggregate(transform(at, (p, k) -> least(3, coalesce(get(at, k + 1) - p, 3))), 0, (a, x) -> a + x)")
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines")
    return three.select("doc_id", *GROUP, *[F.col(c).cast("long").alias(c) for c in counts], covered.cast("long").alias("n_repeat_words"))


def _factor(params: DataFrame, prior: float) -> DataFrame:
    """Add the inverse Cholesky factor ``w_i_j`` of the covariance ``c_i_j``
    and its ``log_det``. The covariance is first pulled towards the normal
    spread with the weight of ``prior`` documents, and a quarter of
    that spread is added, so that a statistic which hardly varies in the core
    doesn't make every deviation from it an outlier."""
    scales = [scale for _, scale in FEATURES.values()]
    p = len(scales)
    own = F.col("n") / (F.col("n") + prior)
    out = params
    for i in range(p):
        for j in range(i + 1):
            normal = F.lit(scales[i] ** 2 if i == j else 0.0)
            rest = own * F.col(f"c_{i}_{j}") + (1 - own) * normal + 0.25 * normal
            for k in range(j):
                rest = rest - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
            out = out.withColumn(f"l_{i}_{j}", F.sqrt(F.greatest(rest, F.lit(1e-12))) if i == j else rest / F.col(f"l_{j}_{j}"))
    for i in range(p):
        for j in range(i + 1):
            inner = F.lit(1.0 if i == j else 0.0)
            for k in range(j, i):
                inner = inner - F.col(f"l_{i}_{k}") * F.col(f"w_{k}_{j}")
            out = out.withColumn(f"w_{i}_{j}", inner / F.col(f"l_{i}_{i}"))
    return out.withColumn("log_det", sum((F.log(f"l_{i}_{i}") for i in range(p)), F.lit(0.0)))


def _distance() -> Column:
    """Squared Mahalanobis distance of ``x_i`` from ``m_i`` under ``w_i_j``."""
    p = range(len(FEATURES))
    rows = [sum((F.col(f"w_{i}_{j}") * (F.col(f"x_{j}") - F.col(f"m_{j}")) for j in range(i + 1)), F.lit(0.0)) for i in p]
    return sum((r * r for r in rows), F.lit(0.0))


def robust_distances(stats: DataFrame, core: float = 0.75, steps: int = 3, prior: float = 20.0) -> DataFrame:
    """Add ``distance``: the squared Mahalanobis distance of each row of
    ``text_statistics`` from the robust centre of its language and source.

    Two starts per group (median with median deviations; mean with covariance)
    each take ``steps`` concentration steps: keep the ``core`` share of the
    rows nearest to the estimate, and estimate anew from them. The start whose
    covariance has the smaller determinant wins. Per step only one row per
    group is gathered, so a group may hold any share of all rows.
    """
    p = range(len(FEATURES))
    group = F.struct(*GROUP).alias("group")
    xs = [f"x_{i}" for i in p]
    x = stats.select("*", group, *[F.expr(f"cast({e} as double)").alias(f"x_{i}") for i, (e, _) in enumerate(FEATURES.values())])
    points = x.select("group", *xs)
    count = F.count(F.lit(1)).alias("n")
    moments = [count, *[F.avg(f"x_{i}").alias(f"m_{i}") for i in p], *[F.covar_pop(f"x_{i}", f"x_{j}").alias(f"c_{i}_{j}") for i in p for j in range(i + 1)]]
    medians = stored(points.groupBy("group").agg(count, *[F.percentile_approx(f"x_{i}", 0.5, 1000).alias(f"m_{i}") for i in p]), "centres")
    spread = [F.pow(1.4826 * F.percentile_approx(F.abs(F.col(f"x_{i}") - F.col(f"m_{i}")), 0.5, 1000), 2).alias(f"c_{i}_{i}") for i in p]
    spreads = points.join(medians, "group").groupBy("group").agg(*spread)
    by_median = medians.join(spreads, "group").select("*", *[F.lit(0.0).alias(f"c_{i}_{j}") for i in p for j in range(i)], F.lit(0).alias("start"))
    by_mean = points.groupBy("group").agg(*moments).withColumn("start", F.lit(1))
    params = stored(_factor(by_median.unionByName(by_mean), prior), "centres")
    for _ in range(steps):
        near = points.join(params, "group").select("group", "start", *xs, _distance().alias("d"))
        edge = near.groupBy("group", "start").agg(F.percentile_approx("d", core, 1000).alias("edge"))
        kept = near.join(edge, ["group", "start"]).where("d <= edge")
        params = stored(_factor(kept.groupBy("group", "start").agg(*moments), prior), "centres")
    fields = [f"m_{i}" for i in p] + [f"w_{i}_{j}" for i in p for j in range(i + 1)]
    best = params.groupBy("group").agg(F.min_by(F.struct(*fields), F.struct("log_det", "start")).alias("b")).select("group", "b.*")
    return x.join(best, "group").select(*stats.columns, _distance().alias("distance"))


def judge_quality(docs: DataFrame, cutoff: float = CUTOFF, min_words: int = 50, max_repeat_percent: int = 50) -> DataFrame:
    """One row per document: the counts of its ``text_statistics``,
    ``base_failed`` (too short, or mostly repeats), ``kept``, and last the group
    and the ``distance`` that it was judged by.

    A document is kept if it passes the two base rules and lies within
    ``cutoff`` of its group. Documents with NULL language or source form groups
    of their own; a NULL or empty text fails as too short; repeated rows are
    judged alike.
    """
    stats = stored(text_statistics(docs), "statistics")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    out = robust_distances(stats).withColumn("base_failed", failed)
    counts = [c for c in stats.columns if c not in GROUP]
    return out.select(*counts, "base_failed", (~F.col("base_failed") & (F.col("distance") <= cutoff)).alias("kept"), *GROUP, "distance")

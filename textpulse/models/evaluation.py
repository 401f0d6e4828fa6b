"""Evaluation metrics as distributed aggregates.

``roc_auc`` is exact (ties count one half) without sorting the data on one task: scores are
first collapsed to (score, positives, negatives); the distinct scores are cut into
quantile ranges; a running sum inside each range gives the pairs won inside it, and a running
sum over the per-range totals (one row per range) adds the pairs won against lower ranges.
Only the range boundaries (a bounded list) and the per-range totals are small; everything
else stays distributed.

Hard-prediction metrics are one aggregate of four counters.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Score ranges used to spread the exact AUC's running sums over many tasks.
AUC_RANGES = 1024
# Thresholds of the binned AUC (at most this many).
BINNED_THRESHOLDS = 1000
# Ranges and thresholds may be off by one rank in this many.
QUANTILE_ACCURACY = 10_000


def _score_counts(df: DataFrame, label_col: str, score_col: str) -> DataFrame:
    valid = df.where(F.col(label_col).isNotNull() & F.col(score_col).isNotNull())
    return valid.groupBy(F.col(score_col).cast("double").alias("s")).agg(
        F.count_if(F.col(label_col) == 1).alias("pos"),
        F.count_if(F.col(label_col) == 0).alias("neg"),
    )


def _splits(bounds) -> list[float]:
    inner = sorted({float(b) for b in (bounds or []) if b is not None})
    return [float("-inf"), *inner, float("inf")]


def _bucketize(df: DataFrame, splits: list[float], col: str = "s", out: str = "b") -> DataFrame:
    return Bucketizer(splits=splits, inputCol=col, outputCol=out, handleInvalid="keep").transform(df)


def _auc_from_sums(df: DataFrame, numerator: Column) -> DataFrame:
    totals = df.agg(numerator.alias("num"), F.sum("pos").alias("p"), F.sum("neg").alias("n"))
    auc = F.when((F.col("p") > 0) & (F.col("n") > 0), F.col("num") / (F.col("p").cast("double") * F.col("n")))
    return totals.select(auc.cast("double").alias("auc"))


def roc_auc(df: DataFrame, label_col: str = "label", score_col: str = "score", ranges: int = AUC_RANGES) -> DataFrame:
    """Exact ROC AUC (one row, ``auc``): P(score of a positive > score of a negative), ties 1/2.

    NULL when there is no positive or no negative row.
    """
    counts = _score_counts(df, label_col, score_col)
    probs = [i / ranges for i in range(1, ranges)]
    bounds = counts.agg(F.percentile_approx("s", probs, QUANTILE_ACCURACY)).first()[0]
    bucketed = _bucketize(counts, _splits(bounds))
    within = Window.partitionBy("b").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    ranked = bucketed.withColumn("below_in_range", F.coalesce(F.sum("neg").over(within), F.lit(0)))
    # Per range: its positives, negatives, and the pairs won inside it. The rows are already
    # partitioned by range, so this aggregate adds no shuffle; it leaves one row per range.
    per_range = ranked.groupBy("b").agg(
        F.sum("pos").alias("pos"),
        F.sum("neg").alias("neg"),
        F.sum(F.col("pos") * (F.col("below_in_range") + 0.5 * F.col("neg"))).alias("inner"),
    )
    # Negatives in all lower ranges: a running sum over at most ``ranges`` rows.
    lower = Window.orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    with_before = per_range.withColumn("before", F.coalesce(F.sum("neg").over(lower), F.lit(0)))
    numerator = F.sum(F.col("inner") + F.col("pos").cast("double") * F.col("before"))
    return _auc_from_sums(with_before, numerator)


def roc_auc_binned(
    df: DataFrame, label_col: str = "label", score_col: str = "score", thresholds: int = BINNED_THRESHOLDS
) -> DataFrame:
    """ROC AUC from at most ``thresholds`` score thresholds (one row, ``auc``).

    Half the thresholds are quantiles of the positives' scores and half of the negatives',
    so every bin holds at most about 2/thresholds of either class; pairs inside one bin count
    one half, which bounds the error by about 2/thresholds.
    """
    valid = df.where(F.col(label_col).isNotNull() & F.col(score_col).isNotNull()).select(
        F.col(label_col).alias("y"), F.col(score_col).cast("double").alias("s")
    )
    half = max(1, thresholds // 2 - 1)
    probs = [i / (half + 1) for i in range(1, half + 1)]
    q = valid.groupBy("y").agg(F.percentile_approx("s", probs, QUANTILE_ACCURACY).alias("q")).collect()
    bounds = [b for row in q for b in (row["q"] or [])]
    bucketed = _bucketize(
        valid.select("s", (F.col("y") == 1).cast("long").alias("pos"), (F.col("y") == 0).cast("long").alias("neg")),
        _splits(bounds),
    )
    bins = bucketed.groupBy("b").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    below = Window.orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    # One row per bin: a bounded, tiny window.
    ranked = bins.withColumn("before", F.coalesce(F.sum("neg").over(below), F.lit(0)))
    numerator = F.sum(F.col("pos") * (F.col("before") + 0.5 * F.col("neg")))
    return _auc_from_sums(ranked, numerator)


def confusion_counts(df: DataFrame, label_col: str = "label", prediction_col: str = "prediction") -> DataFrame:
    """One row of tp, fn, tn, fp, correct, incorrect and the class marginals."""
    y, p = F.col(label_col), F.col(prediction_col)
    return df.agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if(y == p).alias("correct"),
        F.count_if(y != p).alias("incorrect"),
        F.count_if(y == 1).alias("actual_1"),
        F.count_if(p == 1).alias("predicted_1"),
        F.count_if(y == 0).alias("actual_0"),
        F.count_if(p == 0).alias("predicted_0"),
    )


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num.cast("double") / den)


def hard_roc_auc_expr() -> Column:
    """(TPR + TNR) / 2 over confusion counts; NULL when a class is empty."""
    tpr = _ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    tnr = _ratio(F.col("tn"), F.col("tn") + F.col("fp"))
    return (tpr + tnr) / 2


def hard_pr_auc_expr() -> Column:
    """Area under the precision-recall curve of 0/1 predictions.

    The curve runs (0, P) -> (R, P) -> (1, prevalence): auc = R*P + (1-R)*(P+prevalence)/2.
    """
    r = _ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    p = _ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    all_rows = F.col("tp") + F.col("fn") + F.col("tn") + F.col("fp")
    prevalence = _ratio(F.col("tp") + F.col("fn"), all_rows)
    return r * p + (1 - r) * (p + prevalence) / 2


def hard_roc_auc(df: DataFrame, label_col: str = "label", prediction_col: str = "prediction") -> DataFrame:
    return confusion_counts(df, label_col, prediction_col).select(hard_roc_auc_expr().alias("auc"))


def hard_pr_auc(df: DataFrame, label_col: str = "label", prediction_col: str = "prediction") -> DataFrame:
    return confusion_counts(df, label_col, prediction_col).select(hard_pr_auc_expr().alias("auc"))


def _stack(counts: DataFrame, pairs: list[tuple[str, str]], name_col: str, value_col: str, value_type: str) -> DataFrame:
    body = ", ".join(f"'{label}', CAST(`{col}` AS {value_type})" for label, col in pairs)
    return counts.select(F.expr(f"stack({len(pairs)}, {body}) as ({name_col}, {value_col})"))


def prediction_outcomes(df: DataFrame, label_col: str = "label", prediction_col: str = "prediction") -> DataFrame:
    """Two rows (metric, value): 'correct' and 'incorrect'."""
    counts = confusion_counts(df, label_col, prediction_col)
    return _stack(counts, [("correct", "correct"), ("incorrect", "incorrect")], "metric", "value", "BIGINT")


CLASS_MARGINALS = [("actual 1", "actual_1"), ("predicted 1", "predicted_1"), ("actual 0", "actual_0"), ("predicted 0", "predicted_0")]


def actual_vs_predicted(df: DataFrame, label_col: str = "label", prediction_col: str = "prediction") -> DataFrame:
    """Four rows (Measure, Value): class totals of labels and of predictions."""
    counts = confusion_counts(df, label_col, prediction_col)
    return _stack(counts, CLASS_MARGINALS, "Measure", "Value", "BIGINT")


def test_report(scored: DataFrame, label_col: str = "label", score_col: str = "probability_1", prediction_col: str = "prediction") -> DataFrame:
    """(metric, value) rows: roc_auc, hard_roc_auc, hard_pr_auc, outcome and marginal counts."""
    auc = roc_auc(scored, label_col, score_col).select(F.lit("roc_auc").alias("metric"), F.col("auc").alias("value"))
    counts = confusion_counts(scored, label_col, prediction_col).withColumns(
        {"hard_roc_auc": hard_roc_auc_expr(), "hard_pr_auc": hard_pr_auc_expr()}
    )
    pairs = [("hard_roc_auc", "hard_roc_auc"), ("hard_pr_auc", "hard_pr_auc"), ("correct", "correct"), ("incorrect", "incorrect"), *CLASS_MARGINALS]
    return auc.unionByName(_stack(counts, pairs, "metric", "value", "DOUBLE"))


# Two-sided 95% normal quantile of the share intervals.
SHARE_Z = 1.959963984540054


def wilson_interval(successes: Column, trials: Column, z: float = SHARE_Z) -> tuple[Column, Column]:
    """Lower and upper Wilson score bounds of a binomial share (NULL when there are no trials).

    Unlike the normal approximation, the bounds stay inside [0, 1] and remain sensible for
    days with few posts or a share near 0 or 1.
    """
    n = trials.cast("double")
    p = successes.cast("double") / n
    z2 = z * z
    centre = (p + F.lit(z2) / (2 * n)) / (1 + F.lit(z2) / n)
    half = (F.lit(z) / (1 + F.lit(z2) / n)) * F.sqrt(p * (1 - p) / n + F.lit(z2) / (4 * n * n))
    ok = trials > 0
    # The interval always holds p; clamping to p only removes rounding at p = 0 or 1.
    low = F.least(F.greatest(centre - half, F.lit(0.0)), p)
    high = F.greatest(F.least(centre + half, F.lit(1.0)), p)
    return F.when(ok, low), F.when(ok, high)


def daily_positive_share(scored: DataFrame, day_col: str = "day", prediction_col: str = "prediction") -> DataFrame:
    """(day, posts, positive, share, share_low, share_high): share predicted positive per day."""
    per_day = scored.groupBy(day_col).agg(
        F.count(F.lit(1)).alias("posts"), F.count_if(F.col(prediction_col) == 1.0).alias("positive")
    )
    low, high = wilson_interval(F.col("positive"), F.col("posts"))
    return per_day.select(
        day_col, "posts", "positive",
        (F.col("positive") / F.col("posts")).alias("share"),
        low.alias("share_low"), high.alias("share_high"),
    )


CALIBRATION_BINS = 10


def calibration(scored: DataFrame, label_col: str = "label", score_col: str = "probability", bins: int = CALIBRATION_BINS) -> DataFrame:
    """(bin, lower, upper, rows, mean_probability, positive_share) per equal-width probability bin.

    Bin ``i`` holds probabilities in [i/bins, (i+1)/bins); a probability of exactly 1 falls in
    the last bin. Equal widths make each row's bin a function of its own score, so this is one
    grouped aggregate with no global ordering. Bins without rows are absent.
    """
    valid = scored.where(F.col(label_col).isNotNull() & F.col(score_col).isNotNull())
    b = F.least(F.floor(F.col(score_col) * bins), F.lit(bins - 1)).cast("int")
    per_bin = valid.groupBy(b.alias("bin")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(score_col).alias("mean_probability"),
        F.avg((F.col(label_col) == 1).cast("double")).alias("positive_share"),
    )
    return per_bin.select(
        "bin",
        (F.col("bin") / bins).alias("lower"),
        ((F.col("bin") + 1) / bins).alias("upper"),
        "rows",
        "mean_probability",
        "positive_share",
    )


def roc_auc_by(df: DataFrame, group_col: str, label_col: str = "label", score_col: str = "score", ranges: int = AUC_RANGES) -> DataFrame:
    """(group, auc): the exact ROC AUC of every group in one pass, as ``roc_auc`` computes it.

    Range bounds come from one grouped quantile job (at most ``ranges`` per group, for a
    bounded number of groups such as model candidates); each group's counts are cut by its
    own bounds and the running sums are partitioned by (group, range).
    """
    valid = df.where(F.col(label_col).isNotNull() & F.col(score_col).isNotNull())
    counts = valid.groupBy(F.col(group_col).alias("g"), F.col(score_col).cast("double").alias("s")).agg(
        F.count_if(F.col(label_col) == 1).alias("pos"),
        F.count_if(F.col(label_col) == 0).alias("neg"),
    )
    probs = [i / ranges for i in range(1, ranges)]
    bounds = counts.groupBy("g").agg(F.percentile_approx("s", probs, QUANTILE_ACCURACY).alias("q")).collect()
    parts = [_bucketize(counts.where(F.col("g") == F.lit(r["g"])), _splits(r["q"])) for r in bounds]
    if not parts:
        return df.sparkSession.createDataFrame([], f"{group_col} STRING, auc DOUBLE")
    bucketed = parts[0]
    for p in parts[1:]:
        bucketed = bucketed.unionByName(p)
    within = Window.partitionBy("g", "b").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    ranked = bucketed.withColumn("below_in_range", F.coalesce(F.sum("neg").over(within), F.lit(0)))
    per_range = ranked.groupBy("g", "b").agg(
        F.sum("pos").alias("pos"),
        F.sum("neg").alias("neg"),
        F.sum(F.col("pos") * (F.col("below_in_range") + 0.5 * F.col("neg"))).alias("inner"),
    )
    lower = Window.partitionBy("g").orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    with_before = per_range.withColumn("before", F.coalesce(F.sum("neg").over(lower), F.lit(0)))
    totals = with_before.groupBy("g").agg(
        F.sum(F.col("inner") + F.col("pos").cast("double") * F.col("before")).alias("num"),
        F.sum("pos").alias("p"),
        F.sum("neg").alias("n"),
    )
    auc = F.when((F.col("p") > 0) & (F.col("n") > 0), F.col("num") / (F.col("p").cast("double") * F.col("n")))
    return totals.select(F.col("g").alias(group_col), auc.cast("double").alias("auc"))

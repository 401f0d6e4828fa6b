"""Model search: seven candidates compared by 3-fold cross-validated ROC AUC.

The grid spans model families: four regularized logistic regressions, one random forest and
two multinomial naive Bayes. Tokens and hashed counts are computed once; per fold the IDF is
fitted once on the other two folds and shared by all seven candidates, whose fits run
concurrently as separate Spark jobs; each fold's held-out AUCs of all candidates come from
one grouped exact-AUC pass. The winner (highest mean AUC, first in grid order on
ties) is refit on all train rows as a ``PipelineModel`` that starts from raw text, so the
same saved model scores batch tables and streams.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from dataclasses import dataclass
from typing import Callable

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes, RandomForestClassifier
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textpulse.models import evaluation as ev
from textpulse.models import features as fx

FOREST_SEED = 2000
# Rows that a forest is fitted on, at most (give or take a per cent): Spark's forest holds each row
# densely over all its buckets, up to a megabyte a row. Every row is still scored.
FOREST_ROWS = 50_000
SAMPLE_STEPS = 1_000_000
PARALLEL_FITS = 8


@dataclass(frozen=True)
class Candidate:
    """A named estimator. ``compact`` ones see the non-zero-IDF buckets only and are fitted on a
    bounded sample of the rows; the others take sparse vectors of the full hash width."""

    name: str
    make: Callable[[], object]
    compact: bool = False

    def estimator(self):
        est = self.make()
        return est.setFeaturesCol("active") if self.compact else est


def _logistic(reg: float, mix: float):
    return lambda: LogisticRegression(
        featuresCol="features", labelCol="label", maxIter=10, regParam=reg, elasticNetParam=mix, threshold=0.5
    )


def _forest():
    return RandomForestClassifier(
        featuresCol="features", labelCol="label", numTrees=50, maxDepth=5, impurity="gini", seed=FOREST_SEED
    )


def _bayes(smoothing: float):
    return lambda: NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=smoothing)


# The candidate grid, in grid order; names are the class and its tuned values.
CANDIDATES = (
    Candidate("LogisticRegression[0.01, 0.1]", _logistic(0.01, 0.1)),
    Candidate("LogisticRegression[0.01, 0.4]", _logistic(0.01, 0.4)),
    Candidate("LogisticRegression[0.04, 0.1]", _logistic(0.04, 0.1)),
    Candidate("LogisticRegression[0.04, 0.4]", _logistic(0.04, 0.4)),
    Candidate("RandomForestClassifier[]", _forest, compact=True),
    Candidate("NaiveBayes[0.4]", _bayes(0.4)),
    Candidate("NaiveBayes[1.0]", _bayes(1.0)),
)


def candidate(name: str) -> Candidate:
    return next(c for c in CANDIDATES if c.name == name)


def labelled_rows(posts: DataFrame) -> DataFrame:
    """Complete rows with split and label: (tweet_id, text, target, split, label)."""
    rows = fx.with_split(fx.complete_rows(posts))
    labelled, _ = fx.index_labels(rows)
    return labelled


def forest_sample(rows: DataFrame, total: int, most: int = FOREST_ROWS) -> DataFrame:
    """About ``most`` of the ``total`` rows, chosen by a hash of the post id; all if there are no more."""
    if total <= most:
        return rows
    return rows.where(F.pmod(F.xxhash64("tweet_id"), F.lit(SAMPLE_STEPS)) < most * SAMPLE_STEPS // total)


def score(model, df: DataFrame) -> DataFrame:
    """Add ``probability_1`` (probability of label 1) and ``prediction`` (1.0 above 0.5)."""
    out = model.transform(df).withColumn("probability_1", fx.probability_of_positive("probability"))
    return out.withColumn("prediction", (F.col("probability_1") > 0.5).cast("double"))


def cross_validate(
    spark: SparkSession,
    train: DataFrame,
    candidates=CANDIDATES,
    folds: int = fx.NUM_FOLDS,
    parallelism: int = PARALLEL_FITS,
    clean: bool = False,
) -> DataFrame:
    """(candidate, fold, auc) for every candidate and fold of the train rows (``clean``: of cleaned text)."""
    tf = fx.term_frequencies(train.withColumn("fold", fx.fold_column()), clean=clean)
    base = tf.select("tweet_id", "label", "fold", "tf")
    base = base.persist()
    cached: list[DataFrame] = [base]
    try:
        fold_data = []
        for f in range(folds):
            fit_rows = base.where(F.col("fold") != f)
            held = base.where(F.col("fold") == f)
            idf_model = fx.idf().fit(fit_rows)
            fit_feat = idf_model.transform(fit_rows).select("tweet_id", "label", "features").persist()
            held_feat = idf_model.transform(held).select("label", "features").persist()
            cached += [fit_feat, held_feat]
            fold_data.append((fit_feat, held_feat, fx.active_slicer(idf_model), idf_model.numDocs))

        def fit(task):
            c, f = task
            rows, _, slicer, total = fold_data[f]
            return c, f, c.estimator().fit(slicer.transform(forest_sample(rows, total)) if c.compact else rows)

        def held_out(c, f):
            _, rows, slicer, _ = fold_data[f]
            return slicer.transform(rows) if c.compact else rows

        def evaluate(f):
            # One exact-AUC pass per fold over the held-out scores of every candidate.
            scored = [
                score(m, held_out(c, f)).select(F.lit(c.name).alias("candidate"), "label", "probability_1")
                for c, mf, m in models
                if mf == f
            ]
            both = reduce(DataFrame.unionByName, scored)
            aucs = {r["candidate"]: r["auc"] for r in ev.roc_auc_by(both, "candidate", "label", "probability_1").collect()}
            return [(c.name, f, aucs.get(c.name)) for c in candidates]

        # Slowest family first, so the long fits start while the short ones fill the gaps.
        tasks = sorted(((c, f) for f in range(folds) for c in candidates), key=lambda t: "Forest" not in t[0].name)
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            models = list(pool.map(fit, tasks))
            results = [row for rows in pool.map(evaluate, range(folds)) for row in rows]
    finally:
        for df in cached:
            df.unpersist()
    schema = T.StructType(
        [T.StructField("candidate", T.StringType()), T.StructField("fold", T.IntegerType()), T.StructField("auc", T.DoubleType())]
    )
    return spark.createDataFrame(results, schema)


def leaderboard(fold_aucs: DataFrame, candidates=CANDIDATES) -> DataFrame:
    """(grid_index, candidate, mean_auc, rank): rank 1 is the best, ties to the lower index."""
    spark = fold_aucs.sparkSession
    grid = spark.createDataFrame([(i, c.name) for i, c in enumerate(candidates)], "grid_index INT, candidate STRING")
    means = fold_aucs.groupBy("candidate").agg(F.avg("auc").alias("mean_auc"))
    joined = grid.join(means, "candidate", "left").select("grid_index", "candidate", "mean_auc")
    w = Window.orderBy(F.col("mean_auc").desc_nulls_last(), F.col("grid_index").asc())
    return joined.withColumn("rank", F.row_number().over(w))


def best_and_worst(board: DataFrame) -> DataFrame:
    """Two rows (role, grid_index, candidate, mean_auc): highest and lowest mean AUC, ties to the lower index."""
    best = F.min_by(F.struct("grid_index", "candidate", "mean_auc"), F.struct((-F.col("mean_auc")).alias("m"), F.col("grid_index")))
    worst = F.min_by(F.struct("grid_index", "candidate", "mean_auc"), F.struct(F.col("mean_auc").alias("m"), F.col("grid_index")))
    picked = board.agg(best.alias("best"), worst.alias("worst"))
    return picked.select(F.expr("stack(2, 'best', best, 'worst', worst) as (role, r)")).select(
        "role", "r.grid_index", "r.candidate", "r.mean_auc"
    )


def refit(train: DataFrame, c: Candidate, clean: bool = False) -> PipelineModel:
    """The candidate as a text-to-prediction pipeline fitted on all train rows.

    Stages: (cleaner), tokenizer, hashed counts, IDF, (active-bucket slicer), classifier; the
    whole pipeline is one saveable model that scores raw text in batch or streaming, so a
    model trained on cleaned text also cleans what it scores.
    """
    rows = train.select("tweet_id", "text", "label")
    prefix = Pipeline(stages=[*fx.text_stages(clean), fx.idf()]).fit(rows)
    stages = list(prefix.stages)
    data = prefix.transform(rows)
    if c.compact:
        slicer = fx.active_slicer(stages[-1])
        stages.append(slicer)
        data = slicer.transform(forest_sample(data, stages[-2].numDocs))
    stages.append(c.estimator().fit(data))
    return PipelineModel(stages=stages)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)

"""Jobs of the sentiment workflow over the labelled ``training_posts`` table.

``model_search_run`` trains once per data folder and session workspace: it cross-validates
the seven candidates, saves the fold AUCs and the leaderboard as tables, refits and saves
the winning pipeline, checks that the reloaded model predicts the same, and saves the test
scores. Reporting and scoring jobs read those saved outputs instead of retraining.
"""

from __future__ import annotations

import threading
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textpulse.models import evaluation as ev
from textpulse.models import features as fx
from textpulse.models import search
from textpulse.models.coverage import known_tokens, vocabulary_coverage, word_effects
from textpulse.models.daily import add_posts, read_days
from textpulse.models.label_check import check_labels
from textpulse.operators.capture import first_captured
from textpulse.plans.capture_jobs import FIRST_CAPTURED_SQL
from textpulse.sources.landed import read_labelled_csv
from textpulse.sources.tables import read_table
from textpulse.workspace import new_run_dir, shared_root


@dataclass(frozen=True)
class SearchRun:
    root: str

    @property
    def model(self) -> str:
        return f"{self.root}/model"

    @property
    def fold_aucs(self) -> str:
        return f"{self.root}/fold_aucs"

    @property
    def leaderboard(self) -> str:
        return f"{self.root}/leaderboard"

    @property
    def test_scores(self) -> str:
        return f"{self.root}/test_scores"

    @property
    def summary(self) -> str:
        return f"{self.root}/summary"


_RUNS: dict[tuple, SearchRun] = {}
_LOCK = threading.Lock()


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled file, read with its explicit six-column schema."""
    return read_table(spark, data_dir, "training_posts")


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.labelled_rows(_posts(spark, data_dir))


class ModelMismatch(RuntimeError):
    pass


def run_model_search(spark: SparkSession, data_dir: str, clean: bool = False, run_dir: str | None = None) -> SearchRun:
    """Train, compare, refit and save; returns where the outputs were written.

    With ``clean`` the candidates train on cleaned text (links removed, letters and digits
    only), and the saved model cleans what it scores in the same way.
    """
    run = SearchRun(run_dir or new_run_dir(spark, "sentiment_model_search"))
    rows = _labelled(spark, data_dir).persist()
    try:
        train = rows.where(F.col("split") == "train")
        test = rows.where(F.col("split") == "test")
        search.cross_validate(spark, train, clean=clean).write.parquet(run.fold_aucs)
        board = search.leaderboard(spark.read.parquet(run.fold_aucs))
        board.write.parquet(run.leaderboard)
        best = spark.read.parquet(run.leaderboard).where(F.col("rank") == 1).first()
        model = search.refit(train, search.candidate(best["candidate"]), clean=clean)
        model.write().save(run.model)
        reloaded = search.load_model(run.model)
        cols = ["tweet_id", "label", F.col("probability_1").alias("probability"), "prediction"]
        search.score(reloaded, test).select(*cols).write.parquet(run.test_scores)
        saved = spark.read.parquet(run.test_scores)
        fresh = search.score(model, test).select(*cols)
        both = fresh.withColumn("n", F.lit(1)).unionAll(saved.withColumn("n", F.lit(-1)))
        if not both.groupBy(saved.columns).agg(F.sum("n").alias("n")).where("n <> 0").isEmpty():
            raise ModelMismatch("the reloaded model does not predict like the fitted one")
        test_auc = ev.roc_auc(saved, "label", "probability").first()["auc"]
        counts = rows.groupBy("split").count().collect()
        n = {r["split"]: r["count"] for r in counts}
        summary = spark.createDataFrame(
            [(best["candidate"], best["mean_auc"], n.get("train", 0), n.get("test", 0), test_auc)],
            "candidate STRING, mean_auc DOUBLE, train_rows BIGINT, test_rows BIGINT, test_auc DOUBLE",
        )
        summary.write.parquet(run.summary)
    finally:
        rows.unpersist()
    return run


def _training_version(spark: SparkSession, data_dir: str) -> tuple:
    """Changes when a file of the labelled table is added, removed or replaced."""
    meta = F.col("_metadata")
    files = _posts(spark, data_dir).select(meta.file_path, meta.file_size, meta.file_modification_time).distinct()
    return tuple(files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("*"))).first())


def model_search_run(spark: SparkSession, data_dir: str) -> SearchRun:
    """The saved search for this data folder, run first if this process has none of its present files."""
    key = (shared_root(spark), data_dir, _training_version(spark, data_dir))
    with _LOCK:
        if key not in _RUNS:
            _RUNS[key] = run_model_search(spark, data_dir)
        return _RUNS[key]


# ---- labelled-file steps ----------------------------------------------------------------

def training_drop_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.complete_rows(_posts(spark, data_dir))


def training_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _posts(spark, data_dir).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("text").isNotNull() & F.col("target").isNotNull()).alias("complete"),
    )


def training_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _posts(spark, data_dir).groupBy("target").agg(F.count(F.lit(1)).alias("rows"))


def train_val_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.with_split(fx.complete_rows(_posts(spark, data_dir))).select("tweet_id", "split")


def index_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled, _ = fx.index_labels(fx.complete_rows(_posts(spark, data_dir)))
    return labelled.select("tweet_id", "target", "label")


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = fx.complete_rows(_posts(spark, data_dir))
    return fx.tokenizer().transform(rows).select("tweet_id", F.col("words").alias("tokens"))


def hashing_tf(spark: SparkSession, data_dir: str) -> DataFrame:
    tf = fx.term_frequencies(fx.complete_rows(_posts(spark, data_dir)))
    out = fx.exploded_vector(tf, "tf", "count")
    return out.select("tweet_id", "bucket", F.col("count").cast("bigint").alias("count"))


def tf_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    tf = fx.term_frequencies(fx.complete_rows(_posts(spark, data_dir))).select("tweet_id", "tf")
    weighted = fx.idf().fit(tf).transform(tf)
    return fx.exploded_vector(weighted, "features", "weight")


def term_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = fx.tokenizer().transform(fx.complete_rows(_posts(spark, data_dir))).select("words")
    n = rows.count()
    docs = rows.select(F.explode(F.array_distinct("words")).alias("term")).groupBy("term").agg(
        F.count(F.lit(1)).alias("docs")
    )
    idf = F.when(F.col("docs") >= fx.MIN_DOC_FREQ, F.log((F.lit(n) + 1) / (F.col("docs") + 1))).otherwise(F.lit(0.0))
    return docs.withColumn("idf", idf)


def text_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens, hashed counts and train-fitted TF-IDF for every complete row."""
    rows = fx.term_frequencies(_labelled(spark, data_dir))
    model = fx.idf().fit(rows.where(F.col("split") == "train"))
    weighted = model.transform(rows)
    parts = weighted.select("tweet_id", "split", "label", fx.sparse_parts("features").alias("p"))
    return parts.select("tweet_id", "split", "label", F.col("p.indices").alias("indices"), F.col("p.values").alias("values"))


# ---- single candidates ------------------------------------------------------------------

def _fit_and_score(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    rows = _labelled(spark, data_dir)
    model = search.refit(rows.where(F.col("split") == "train"), search.candidate(name))
    scored = search.score(model, rows.where(F.col("split") == "test"))
    return scored.select("tweet_id", "label", F.col("probability_1").alias("probability"), "prediction")


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fit_and_score(spark, data_dir, "LogisticRegression[0.01, 0.1]")


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fit_and_score(spark, data_dir, "RandomForestClassifier[]")


def naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fit_and_score(spark, data_dir, "NaiveBayes[1.0]")


# ---- the search and its reports ---------------------------------------------------------

def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(model_search_run(spark, data_dir).fold_aucs)


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(model_search_run(spark, data_dir).leaderboard)


def best_worst_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.best_and_worst(model_leaderboard(spark, data_dir))


def sentiment_model_search(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """The winning candidate and its test AUC. With ``run_dir``, the search runs anew and leaves its
    outputs there; scoring jobs take the model from ``<run_dir>/model``."""
    run = run_model_search(spark, data_dir, run_dir=run_dir) if run_dir else model_search_run(spark, data_dir)
    return spark.read.parquet(run.summary)


def predict_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(model_search_run(spark, data_dir).test_scores)


def sentiment_test_report(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = predict_sentiment(spark, data_dir)
    return ev.test_report(scored, "label", "probability", "prediction")


def model_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the saved model's test probabilities read as shares: per probability bin, the
    mean predicted probability against the observed share of positives."""
    return ev.calibration(predict_sentiment(spark, data_dir), "label", "probability")


def model_vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, how much of the captured posts' wording the model has learned from its training rows."""
    train = fx.with_split(fx.complete_rows(_posts(spark, data_dir))).where(F.col("split") == "train")
    return vocabulary_coverage(first_captured(read_table(spark, data_dir, "statuses")), known_tokens(train))


def saved_model(spark: SparkSession, data_dir: str, model_path: str | None = None):
    """The model saved at ``model_path``, or else the winner of this data folder's search."""
    return search.load_model(model_path or model_search_run(spark, data_dir).model)


def labelled_file_check(spark: SparkSession, data_dir: str, feed_dir: str | None = None) -> DataFrame:
    """Findings in the labelled CSV file ``feed_dir`` (by default ``labelled`` in the data folder)."""
    return check_labels(read_labelled_csv(spark, feed_dir or f"{data_dir}/labelled"))


def model_word_effects(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Every word the saved model has learned: its use in the training rows and the sentiment read from it."""
    return word_effects(saved_model(spark, data_dir, model_path), _labelled(spark, data_dir).where(F.col("split") == "train"))


# Parts of the train rows on which the winner is fitted, in eighths.
CURVE_EIGHTHS = (1, 2, 4, 8)


def training_size_curve(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """(eighths, train_rows, train_auc, test_auc): the winning candidate fitted on growing parts of the train rows.

    The winner comes from the search saved in ``run_dir``, or else from this data folder's. The parts are
    nested and cut by a hash of the post id; a part without rows of both labels has no AUC.
    """
    search_run = SearchRun(run_dir) if run_dir else model_search_run(spark, data_dir)
    best = search.candidate(spark.read.parquet(search_run.leaderboard).where(F.col("rank") == 1).first()["candidate"])
    rows = _labelled(spark, data_dir).withColumn("number", fx.split_number()).persist()
    points = []
    try:
        for eighths in CURVE_EIGHTHS:
            part = rows.where((F.col("split") == "train") & (F.col("number") * 8 < fx.TRAIN_BUCKETS * eighths))
            n, low, high = part.agg(F.count(F.lit(1)), F.min("label"), F.max("label")).first()
            aucs = [None, None]
            if n and low != high:
                model = search.refit(part, best)
                aucs = [ev.roc_auc(search.score(model, side), "label", "probability_1").first()["auc"] for side in (part, rows.where(F.col("split") == "test"))]
            points.append((eighths, n, *aucs))
    finally:
        rows.unpersist()
    return spark.createDataFrame(points, "eighths INT, train_rows BIGINT, train_auc DOUBLE, test_auc DOUBLE")


# Times at which the daily table was brought up to date.
REFRESH_CUTS = ("2020-04-01T00:00:00Z", "2020-05-01T00:00:00Z", "2020-06-01T00:00:00Z")


def daily_sentiment_refresh(spark: SparkSession, data_dir: str, run_dir: str | None = None, model_path: str | None = None, cuts: Sequence[str] = REFRESH_CUTS) -> DataFrame:
    """The daily sentiment table after a run at each of ``cuts`` and one at the end, each on what was received since the last."""
    model, folder = saved_model(spark, data_dir, model_path), run_dir or new_run_dir(spark, "daily_sentiment_refresh")
    received, statuses = F.col("received_at"), read_table(spark, data_dir, "statuses")
    times = [F.to_timestamp(F.lit(c)) for c in cuts]
    for run, (since, until) in enumerate(zip([None, *times], [*times, None]), 1):
        since_then = statuses if since is None else statuses.where(received >= since)
        add_posts(first_captured(since_then if until is None else since_then.where(received < until)), model, folder, run)
    return read_days(spark, folder)


# ---- the same results in SQL ------------------------------------------------------------

_COMPLETE = "SELECT tweet_id, text, target FROM training_posts WHERE text IS NOT NULL AND target IS NOT NULL"
_BUCKET = "CAST(('0x' || substr(md5('2000:' || CAST(tweet_id AS VARCHAR)), 1, 8))::UBIGINT % 10000 AS BIGINT)"

TRAINING_DROP_NULLS_SQL = _COMPLETE
TRAINING_ROW_COUNTS_SQL = (
    "SELECT count(*) AS rows, count(*) FILTER (WHERE text IS NOT NULL AND target IS NOT NULL) AS complete FROM training_posts"
)
TRAINING_CLASS_COUNTS_SQL = "SELECT target, count(*) AS rows FROM training_posts GROUP BY target"
TRAIN_VAL_TEST_SPLIT_SQL = (
    f"SELECT tweet_id, CASE WHEN {_BUCKET} < 7000 THEN 'train' WHEN {_BUCKET} < 7100 THEN 'validation' "
    f"ELSE 'test' END AS split FROM ({_COMPLETE})"
)
INDEX_LABELS_SQL = (
    f"WITH c AS ({_COMPLETE}), v AS (SELECT t, CAST(row_number() OVER (ORDER BY t) - 1 AS DOUBLE) AS label "
    "FROM (SELECT DISTINCT CAST(target AS VARCHAR) AS t FROM c)) "
    "SELECT tweet_id, target, label FROM c JOIN v ON v.t = CAST(c.target AS VARCHAR)"
)
_WORDS = "string_split(regexp_replace(lower({t}), '[ \\t\\n\\x0B\\f\\r]', ' ', 'g'), ' ')"
MODEL_VOCABULARY_COVERAGE_SQL = (
    f"WITH train AS (SELECT row_number() OVER () AS n, text FROM ({_COMPLETE}) WHERE {_BUCKET} < 7000), "
    f"known AS (SELECT token FROM (SELECT DISTINCT n, unnest({_WORDS.format(t='text')}) AS token FROM train) GROUP BY token HAVING count(*) >= 5), "
    f"p AS (SELECT tweet_id, CAST(timezone('UTC', date) AS DATE) AS day, tweet FROM ({FIRST_CAPTURED_SQL})), "
    f"w AS (SELECT tweet_id, unnest({_WORDS.format(t='tweet')}) AS word FROM p), "
    "c AS (SELECT tweet_id, count(*) AS tokens, count(*) FILTER (WHERE word IN (SELECT token FROM known)) AS known FROM w WHERE word <> '' GROUP BY tweet_id) "
    "SELECT day, count(*) AS posts, CAST(coalesce(sum(tokens), 0) AS BIGINT) AS tokens, CAST(coalesce(sum(known), 0) AS BIGINT) AS known_tokens, "
    "count(*) FILTER (WHERE coalesce(known, 0) = 0) AS blind_posts FROM p LEFT JOIN c USING (tweet_id) GROUP BY day"
)

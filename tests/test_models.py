"""Metrics, features and models on small rows built here, checked against brute force."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from textpulse.models import evaluation as ev
from textpulse.models import features as fx
from textpulse.models import search
from textpulse.plans import sentiment_jobs as sj
from textpulse.sources.tables import read_table
from textpulse.workspace import new_run_dir

EIGHT = [(0.9, 1), (0.8, 1), (0.8, 0), (0.6, 1), (0.4, 0), (0.3, 1), (0.2, 0), (0.1, 0)]


def brute_auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


@pytest.fixture(scope="module")
def eight(spark):
    df = spark.createDataFrame([(float(s), float(y)) for s, y in EIGHT], "score DOUBLE, label DOUBLE")
    return df.withColumn("prediction", (F.col("score") > 0.5).cast("double"))


def test_metrics_on_eight_pairs(eight):
    assert ev.roc_auc(eight, "label", "score").first()["auc"] == pytest.approx(0.78125)
    assert ev.roc_auc_binned(eight, "label", "score").first()["auc"] == pytest.approx(0.78125)
    assert ev.hard_roc_auc(eight).first()["auc"] == pytest.approx(0.75)
    assert ev.hard_pr_auc(eight).first()["auc"] == pytest.approx(0.71875)
    assert {r[0]: r[1] for r in ev.prediction_outcomes(eight).collect()} == {"correct": 6, "incorrect": 2}
    assert {r[0]: r[1] for r in ev.actual_vs_predicted(eight).collect()} == {
        "actual 1": 4, "predicted 1": 4, "actual 0": 4, "predicted 0": 4,
    }


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_exact_auc_matches_brute_force_with_many_ties(spark, seed):
    rng = random.Random(seed)
    pairs = [(round(rng.random(), rng.choice([1, 2, 4])), rng.random() < 0.3) for _ in range(3000)]
    df = spark.createDataFrame([(s, 1.0 if y else 0.0) for s, y in pairs], "score DOUBLE, label DOUBLE")
    exact = ev.roc_auc(df, "label", "score", ranges=16).first()["auc"]
    want = brute_auc([(s, 1 if y else 0) for s, y in pairs])
    assert exact == pytest.approx(want, abs=1e-12)
    binned = ev.roc_auc_binned(df, "label", "score").first()["auc"]
    assert abs(binned - want) <= 0.005


def test_auc_is_null_without_both_classes(spark):
    df = spark.createDataFrame([(0.3, 1.0), (0.5, 1.0)], "score DOUBLE, label DOUBLE")
    assert ev.roc_auc(df, "label", "score").first()["auc"] is None
    assert ev.roc_auc_binned(df, "label", "score").first()["auc"] is None
    df = df.withColumn("prediction", F.lit(1.0))
    assert ev.hard_roc_auc(df).first()["auc"] is None


def test_tokenizer_edge_cases(spark):
    df = spark.createDataFrame([(" A  b,\tC  ",), ("",), ("  ",)], "text STRING")
    got = [r["words"] for r in fx.tokenizer().transform(df).collect()]
    assert got == [["", "a", "", "b,", "c"], [""], []]


def test_hash_buckets(spark):
    df = spark.createDataFrame([(1, "good covid19 good")], "tweet_id LONG, text STRING")
    parts = fx.exploded_vector(fx.term_frequencies(df), "tf", "count").collect()
    assert sorted((r["bucket"], r["count"]) for r in parts) == [(32650, 1.0), (113432, 2.0)]


def test_label_index_is_alphabetical_whatever_the_majority(spark):
    df = spark.createDataFrame([(1, 4), (2, 4), (3, 0)], "tweet_id LONG, target INT")
    labelled, _ = fx.index_labels(df)
    assert {r["target"]: r["label"] for r in labelled.collect()} == {0: 0.0, 4: 1.0}


def test_split_is_deterministic_and_shared_by_copies(spark):
    rows = [(i % 500, "t", 0) for i in range(2000)]
    df = spark.createDataFrame(rows, "tweet_id LONG, text STRING, target INT")
    a = fx.with_split(df.repartition(7)).select("tweet_id", "split").distinct()
    b = fx.with_split(df.repartition(3)).select("tweet_id", "split").distinct()
    assert a.count() == 500, "copies of an id share a split"
    assert sorted(a.collect()) == sorted(b.collect()), "independent of partitioning"
    folds = df.withColumn("fold", fx.fold_column()).select("tweet_id", "fold").distinct()
    assert folds.count() == 500 and {r[0] for r in folds.select("fold").distinct().collect()} == {0, 1, 2}


def test_idf_is_fitted_on_train_rows_only(spark):
    folder = data_dir("sf0.01")
    feats = sj.text_features(spark, folder)
    rows = fx.term_frequencies(search.labelled_rows(read_table(spark, folder, "training_posts")))
    train = rows.where(F.col("split") == "train")
    n = train.count()
    df = {r["bucket"]: r["df"] for r in fx.exploded_vector(train, "tf", "c", keep=()).groupBy("bucket").agg(F.count(F.lit(1)).alias("df")).collect()}
    sample = feats.where(F.col("split") == "test").limit(20).collect()
    tf = {r["tweet_id"]: r for r in fx.exploded_vector(rows, "tf", "c").collect()}
    checked = 0
    for r in sample:
        counts = {}
        for p in fx.exploded_vector(rows.where(F.col("tweet_id") == r["tweet_id"]).limit(1), "tf", "c").collect():
            counts[p["bucket"]] = p["c"]
        for b, v in zip(r["indices"], r["values"]):
            d = df.get(b, 0)
            idf = math.log((n + 1) / (d + 1)) if d >= fx.MIN_DOC_FREQ else 0.0
            assert v == pytest.approx(counts[b] * idf)
            checked += 1
    assert checked > 0 and tf


def test_naive_bayes_matches_its_formula(spark):
    rng = np.random.default_rng(5)
    dim = 6
    rows = []
    for i in range(60):
        y = float(i % 2)
        x = rng.integers(0, 4, size=dim).astype(float) + (2.0 * y) * (np.arange(dim) < 3)
        rows.append((y, [float(v) for v in x]))
    from pyspark.ml.linalg import Vectors

    df = spark.createDataFrame([(y, Vectors.dense(x)) for y, x in rows], ["label", "features"])
    model = search.candidate("NaiveBayes[1.0]").make().fit(df)
    X = np.array([x for _, x in rows])
    Y = np.array([y for y, _ in rows])
    s = 1.0
    logp = {c: math.log(((Y == c).sum() + s) / (len(Y) + 2 * s)) for c in (0.0, 1.0)}
    theta = {c: np.log((X[Y == c].sum(0) + s) / (X[Y == c].sum() + dim * s)) for c in (0.0, 1.0)}
    scored = search.score(model, df).collect()
    for r, x in zip(scored, X):
        s0, s1 = logp[0.0] + x @ theta[0.0], logp[1.0] + x @ theta[1.0]
        assert r["probability_1"] == pytest.approx(math.exp(s1) / (math.exp(s0) + math.exp(s1)), rel=1e-9)
        assert r["prediction"] == (1.0 if s1 > s0 else 0.0)


def test_separable_text_reaches_auc_one(spark):
    rows = [(i, f"great happy {i % 7}" if i % 2 else f"awful sad {i % 5}", 4 if i % 2 else 0) for i in range(200)]
    df = spark.createDataFrame(rows, "tweet_id LONG, text STRING, target INT")
    labelled, _ = fx.index_labels(df)
    model = search.refit(labelled, search.candidate("LogisticRegression[0.01, 0.1]"))
    auc = ev.roc_auc(search.score(model, labelled), "label", "probability_1").first()["auc"]
    assert auc == 1.0


def test_grid_has_seven_named_candidates():
    assert [c.name for c in search.CANDIDATES] == [
        "LogisticRegression[0.01, 0.1]", "LogisticRegression[0.01, 0.4]", "LogisticRegression[0.04, 0.1]",
        "LogisticRegression[0.04, 0.4]", "RandomForestClassifier[]", "NaiveBayes[0.4]", "NaiveBayes[1.0]",
    ]


def test_best_and_worst_ties_go_to_lower_index(spark):
    board = spark.createDataFrame([(i, f"c{i}", m) for i, m in enumerate([0.5, 0.7, 0.7, 0.4, 0.4, 0.6, 0.5])],
                                  "grid_index INT, candidate STRING, mean_auc DOUBLE")
    got = {r["role"]: r["grid_index"] for r in search.best_and_worst(board).collect()}
    assert got == {"best": 1, "worst": 3}
    same = spark.createDataFrame([(i, f"c{i}", 0.5) for i in range(7)], "grid_index INT, candidate STRING, mean_auc DOUBLE")
    assert {r["role"]: r["grid_index"] for r in search.best_and_worst(same).collect()} == {"best": 0, "worst": 0}


def test_saved_model_predicts_the_same_after_loading(spark):
    rows = [(i, f"good {i % 3}" if i % 2 else f"bad {i % 4}", 4 if i % 2 else 0) for i in range(80)]
    labelled, _ = fx.index_labels(spark.createDataFrame(rows, "tweet_id LONG, text STRING, target INT"))
    model = search.refit(labelled, search.candidate("RandomForestClassifier[]"))
    path = f"{new_run_dir(spark, 'test_model')}/model"
    model.write().save(path)
    a = search.score(model, labelled).select("tweet_id", "probability_1").collect()
    b = search.score(search.load_model(path), labelled).select("tweet_id", "probability_1").collect()
    assert sorted(a) == sorted(b)


def _wilson(k, n, z=ev.SHARE_Z):
    p = k / n
    centre = (p + z * z / (2 * n)) / (1 + z * z / n)
    half = z / (1 + z * z / n) * math.sqrt(p * (1 - p) / n + z * z / (4 * n * n))
    return max(centre - half, 0.0), min(centre + half, 1.0)


def test_daily_share_interval_matches_its_formula(spark):
    # Predictions made up for the test: a day with no positives, one with all, a mixed one.
    rows = [("d1", 0.0)] * 7 + [("d2", 1.0)] * 3 + [("d3", 1.0)] * 40 + [("d3", 0.0)] * 60
    got = {r["day"]: r for r in ev.daily_positive_share(spark.createDataFrame(rows, "day STRING, prediction DOUBLE")).collect()}
    for day, k, n in (("d1", 0, 7), ("d2", 3, 3), ("d3", 40, 100)):
        low, high = _wilson(k, n)
        r = got[day]
        assert (r["posts"], r["positive"]) == (n, k) and r["share"] == pytest.approx(k / n)
        assert r["share_low"] == pytest.approx(low) and r["share_high"] == pytest.approx(high)
        assert 0.0 <= r["share_low"] <= r["share"] <= r["share_high"] <= 1.0


def test_cleaning_stage_matches_the_column_cleaning(spark):
    from textpulse.functions import text as tx

    # Texts made up for the test: links, punctuation, runs of spaces, empty and NULL.
    texts = ["Stay home!! https://x.co/a-b?c=1  now", "  RT @me: #Covid19 &amp; more ", "", None, "ok\ttab"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "tweet_id LONG, text STRING")
    staged = fx.text_cleaner().transform(df).select("tweet_id", fx.CLEAN_TEXT_COL)
    direct = df.select("tweet_id", tx.clean_for_terms(tx.strip_urls("text")).alias(fx.CLEAN_TEXT_COL))
    assert sorted(staged.collect()) == sorted(direct.collect())


def test_model_trained_on_clean_text_cleans_what_it_scores(spark):
    rows = [(i, f"great happy {i % 7}" if i % 2 else f"awful sad {i % 5}", 4 if i % 2 else 0) for i in range(120)]
    labelled, _ = fx.index_labels(spark.createDataFrame(rows, "tweet_id LONG, text STRING, target INT"))
    model = search.refit(labelled, search.candidate("NaiveBayes[1.0]"), clean=True)
    path = f"{new_run_dir(spark, 'test_clean_model')}/model"
    model.write().save(path)
    loaded = search.load_model(path)
    assert type(loaded.stages[0]).__name__ == "SQLTransformer"
    probe = spark.createDataFrame(
        [(1, "great happy"), (2, "great!!! happy... https://x.co/abc")], "tweet_id LONG, text STRING"
    )
    p = {r["tweet_id"]: r["probability_1"] for r in search.score(loaded, probe).collect()}
    assert p[1] == pytest.approx(p[2]) and p[1] > 0.5


def test_frequency_label_order_puts_the_majority_first(spark):
    df = spark.createDataFrame([(i, "t", 4 if i < 7 else 0) for i in range(10)], "tweet_id LONG, text STRING, target INT")
    by_freq, _ = fx.index_labels(df, order="frequencyDesc")
    by_text, _ = fx.index_labels(df)
    assert {(r["target"], r["label"]) for r in by_freq.collect()} == {(4, 0.0), (0, 1.0)}
    assert {(r["target"], r["label"]) for r in by_text.collect()} == {(0, 0.0), (4, 1.0)}
    with pytest.raises(ValueError):
        fx.label_indexer(order="bogus")


def test_calibration_matches_brute_force(spark):
    # Scores made up for the test, including the edges 0 and 1 and a NULL.
    rows = [(1.0, 0.0), (0.0, 0.05), (1.0, 0.95), (1.0, 1.0), (0.0, 0.5), (1.0, 0.55), (0.0, None), (None, 0.3)]
    df = spark.createDataFrame(rows, "label DOUBLE, probability DOUBLE")
    got = {r["bin"]: r for r in ev.calibration(df).collect()}
    want = {}
    for label, p in rows:
        if label is None or p is None:
            continue
        want.setdefault(min(int(math.floor(p * 10)), 9), []).append((label, p))
    assert set(got) == set(want)
    for b, pairs in want.items():
        r = got[b]
        assert r["rows"] == len(pairs)
        assert r["mean_probability"] == pytest.approx(sum(p for _, p in pairs) / len(pairs))
        assert r["positive_share"] == pytest.approx(sum(1 for y, _ in pairs if y == 1) / len(pairs))
        assert (r["lower"], r["upper"]) == pytest.approx((b / 10, (b + 1) / 10))


def test_scoring_and_vector_extraction_stay_in_the_jvm(spark):
    rows = [(i, f"good {i % 3}" if i % 2 else f"bad {i % 4}", 4 if i % 2 else 0) for i in range(60)]
    labelled, _ = fx.index_labels(spark.createDataFrame(rows, "tweet_id LONG, text STRING, target INT"))
    model = search.refit(labelled, search.candidate("LogisticRegression[0.01, 0.1]"))
    scored = search.score(model, labelled)
    parts = fx.exploded_vector(fx.term_frequencies(labelled), "tf", "count")
    for df in (scored, parts):
        df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_grouped_auc_equals_the_per_group_auc(spark):
    rng = random.Random(7)
    # Scores made up for the test: three groups with many ties, and one with a single class.
    rows = [(g, float(rng.randint(0, 1)), round(rng.random(), 2)) for g in "abc" for _ in range(400)] + [("d", 1.0, 0.5)]
    df = spark.createDataFrame(rows, "g STRING, label DOUBLE, score DOUBLE")
    got = {r["g"]: r["auc"] for r in ev.roc_auc_by(df, "g").collect()}
    for g in "abcd":
        want = ev.roc_auc(df.where(F.col("g") == g)).first()["auc"]
        assert got[g] == pytest.approx(want, abs=1e-12) if want is not None else got[g] is None


def test_grouped_auc_of_no_rows_is_empty(spark):
    empty = spark.createDataFrame([], "g STRING, label DOUBLE, score DOUBLE")
    assert ev.roc_auc_by(empty, "g").collect() == []
    one_class = spark.createDataFrame([("a", 1.0, 0.2), ("a", 1.0, 0.9)], "g STRING, label DOUBLE, score DOUBLE")
    assert [tuple(r) for r in ev.roc_auc_by(one_class, "g").collect()] == [("a", None)]


@pytest.fixture(scope="module")
def weighted(spark):
    """Split, label and TF-IDF entries of every complete row of a small folder."""
    return sj.text_features(spark, data_dir("sf0.001")).collect()


def test_tf_idf_job_matches_brute_force(spark):
    folder = data_dir("sf0.001")
    counts = [(r["tweet_id"], r["bucket"], r["count"]) for r in sj.hashing_tf(spark, folder).collect()]
    n = sj.training_drop_nulls(spark, folder).count()
    rows_with = Counter(bucket for _, bucket, _ in counts)
    idf = {b: math.log((n + 1) / (d + 1)) if d >= fx.MIN_DOC_FREQ else 0.0 for b, d in rows_with.items()}
    want = sorted((i, b, round(c * idf[b], 6)) for i, b, c in counts)
    got = sorted((r["tweet_id"], r["bucket"], round(r["weight"], 6)) for r in sj.tf_idf(spark, folder).collect())
    assert got == want


def test_term_document_frequency_job_matches_brute_force(spark):
    folder = data_dir("sf0.001")
    lists = [r["tokens"] for r in sj.tokenize(spark, folder).collect()]
    docs = Counter(t for tokens in lists for t in set(tokens))
    got = {r["term"]: (r["docs"], r["idf"]) for r in sj.term_document_frequency(spark, folder).collect()}
    assert {t: d for t, (d, _) in got.items()} == docs
    for d, idf in got.values():
        assert idf == pytest.approx(math.log((len(lists) + 1) / (d + 1)) if d >= fx.MIN_DOC_FREQ else 0.0)


def test_naive_bayes_job_matches_its_formula_at_full_hash_width(spark, weighted):
    sums, rows = np.zeros((2, fx.NUM_FEATURES)), np.zeros(2)
    for r in weighted:
        if r["split"] == "train":
            np.add.at(sums[int(r["label"])], r["indices"], r["values"])
            rows[int(r["label"])] += 1
    prior = np.log((rows + 1) / (rows.sum() + 2))
    theta = np.log((sums + 1) / (sums.sum(1, keepdims=True) + fx.NUM_FEATURES))
    want = {}
    for r in weighted:
        if r["split"] == "test":
            a, b = prior + theta[:, r["indices"]] @ np.array(r["values"])
            want[r["tweet_id"]] = 1 / (1 + math.exp(a - b))
    got = {r["tweet_id"]: r["probability"] for r in sj.naive_bayes(spark, data_dir("sf0.001")).collect()}
    assert got == pytest.approx(want, rel=1e-6)


@pytest.mark.parametrize("job, least", [(sj.logistic_regression, 0.65), (sj.random_forest, 0.6)])
def test_classifier_jobs_rank_the_test_rows_and_repeat(spark, job, least):
    folder = data_dir("sf0.01")
    first, again = (sorted((r["tweet_id"], r["label"], round(r["probability"], 9), r["prediction"]) for r in job(spark, folder).collect()) for _ in range(2))
    assert first == again
    assert [r[0] for r in first] == sorted(r[0] for r in sj.train_val_test_split(spark, folder).where("split = 'test'").collect())
    assert all(0 <= p <= 1 and hard == (p > 0.5) for _, _, p, hard in first)
    assert brute_auc([(p, label) for _, label, p, _ in first]) > least


def test_forest_sample_is_bounded_and_keeps_copies_together(spark):
    rows = spark.range(20_000).selectExpr("id % 10000 AS tweet_id")
    sample = search.forest_sample(rows, 20_000, most=4000)
    assert 3600 < sample.count() < 4400
    assert sample.groupBy("tweet_id").count().where("count <> 2").isEmpty()
    assert search.forest_sample(rows, 20_000, most=20_000).count() == 20_000

"""Reports on the capture, the maps and the labelled file against plain Python over the same rows."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from conftest import as_bag, data_dir, duck_for
from textpulse.functions.stopwords import ENGLISH_STOP_WORDS
from textpulse.models import search
from textpulse.models.features import complete_rows, tokenizer, with_split
from textpulse.models.label_check import check_labels
from textpulse.operators import cases, terms
from textpulse.operators.capture import capture_sessions, first_captured, first_unspammed
from textpulse.plans import capture_jobs, case_jobs, sentiment_jobs
from textpulse.sources.tables import read_table

FOLDERS = [f for f in ("sf0.01", "odd") if os.path.isdir(data_dir(f))]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("wait", [1001, 40_000])
def test_sessions_end_at_long_pauses(spark, folder, wait):
    statuses = read_table(spark, data_dir(folder), "statuses")
    times = sorted(r[0] for r in statuses.select("received_at").collect())
    posts = Counter(r[0] for r in first_captured(statuses, keep=("received_at",)).select("received_at").collect())
    want, before = [], None
    for at in times:
        pause = None if before is None else at - before
        if pause is None or pause >= timedelta(seconds=wait):
            want.append([at, at, None if pause is None else pause // timedelta(seconds=1), 0, 0])
        want[-1][1], before = at, at
        want[-1][3] += 1
        want[-1][4] += posts.pop(at, 0)
    assert as_bag(capture_sessions(statuses, wait=wait).collect()) == as_bag(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_suggested_keywords_by_likelihood_ratio(spark, folder):
    posts = first_unspammed(read_table(spark, data_dir(folder), "statuses"))
    rows = terms.clean_posts(posts).collect()
    seen, total = defaultdict(lambda: [0, 0]), [0, 0]
    stop = {"", *ENGLISH_STOP_WORDS}
    for row in rows:
        missed = not any(k.lower() in row["tweet"].lower() for k in ("#Covid19", "Covid19", "Coronavirus"))
        total[missed] += 1
        for word in {w.lower() for w in row["cleaned"].split(" ")} - stop:
            seen[word][missed] += 1
    want = []
    for word, (on, off) in seen.items():
        if off and on * sum(total) > (on + off) * total[0]:
            cells = [(on, on + off, total[0]), (off, on + off, total[1]), (total[0] - on, sum(total) - on - off, total[0]), (total[1] - off, sum(total) - on - off, total[1])]
            want.append((-2 * sum(o * math.log(o * sum(total) / (r * c)) for o, r, c in cells if o), word, on, off))
    found = capture_jobs.keyword_suggestions(spark, data_dir(folder)).orderBy("rank").collect()
    best = sorted(want, key=lambda x: (round(x[0], 9), x[1]))[:50]
    assert [(r["term"], r["on_topic"], r["missed"]) for r in found] == [x[1:] for x in best]
    assert [r["score"] for r in found] == pytest.approx([-x[0] for x in best]) and [r["rank"] for r in found] == list(range(1, len(best) + 1))


@pytest.mark.parametrize("folder", FOLDERS)
def test_map_gaps_are_the_names_the_maps_lack(spark, folder):
    con = duck_for(data_dir(folder))
    entries = con.execute(f"SELECT country, total_confirmed FROM ({case_jobs.COUNTRY_ENTRIES_SQL}) WHERE contains(date, '2020') AND payload_id = (SELECT payload_id FROM summary_payloads ORDER BY fetched_at DESC, payload_id DESC LIMIT 1)").fetchall()
    provinces = con.execute(f"SELECT province, confirmed FROM ({case_jobs.LATEST_PER_STATE_SQL})").fetchall()
    want = []
    for chart, rows, codes in (("world", entries, "SELECT country FROM country_codes"), ("states", provinces, "SELECT state FROM state_codes")):
        named, coded = {n for n, _ in rows}, {r[0] for r in con.execute(codes).fetchall()}
        for missing, names, others in (("code", named - coded, coded), ("report", coded - named, named)):
            for name in names:
                alike = [o for o in others if None not in (o, name) and o.strip(" ").lower() == name.strip(" ").lower()]
                want.append((chart, name, missing, max((v for n, v in rows if n == name and v is not None), default=None), min(alike, default=None)))
    assert as_bag(case_jobs.map_gaps(spark, data_dir(folder)).collect()) == as_bag(want)


def test_a_place_without_a_name_has_one_gap(spark):
    reported = spark.createDataFrame([(None, 3), (None, 5), ("A ", None), ("B", 1)], "place string, value long")
    found = cases.name_gaps(reported, spark.createDataFrame([("a",), ("B",), ("B",), ("c",)], "place string"))
    assert as_bag(found.collect()) == as_bag([(None, "code", 5, None), ("A ", "code", None, "a"), ("a", "report", None, "A "), ("c", "report", None, None)])


@pytest.mark.parametrize("folder", FOLDERS)
def test_label_findings_equal_plain_rules(spark, folder):
    posts = read_table(spark, data_dir(folder), "training_posts")
    complete = with_split(complete_rows(posts))
    rows = [(r["tweet_id"], r["target"], r["text"], r["split"], tuple(r["words"])) for r in tokenizer().transform(complete).collect()]
    targets, trained = defaultdict(set), set()
    for _, target, _, split, words in rows:
        targets[words].add(target)
        if split == "train":
            trained.add(words)
    whole = Counter(tuple(r) for r in posts.collect())
    want = [("contradicted", *r[:3]) for r in rows if len(targets[r[4]]) > 1] + [("leaked", *r[:3]) for r in rows if r[3] == "test" and r[4] in trained]
    column = posts.columns.index
    for row, n in whole.items():
        tweet, target, text = row[column("tweet_id")], row[column("target")], row[column("text")]
        want += [("incomplete", tweet, target, text)] * n if text is None or target is None else [("repeated", tweet, target, text)] * (n - 1)
    assert as_bag(check_labels(posts).collect()) == as_bag(want)


def test_no_token_and_an_empty_token_differ(spark):
    rows = [(0, 1, "", 0), (4, 2, " ", 0), (0, 3, "Same  Words", 0), (4, 4, "same\t\twords", 0), (4, 5, "same words", 0)]
    posts = spark.createDataFrame(rows, "target int, tweet_id long, text string, other int")
    assert {r["tweet_id"] for r in check_labels(posts).where("finding = 'contradicted'").collect()} == {3, 4}


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    rows = search.labelled_rows(read_table(spark, data_dir("sf0.01"), "training_posts")).where("split = 'train'")
    path = str(tmp_path_factory.mktemp("models") / "model")
    search.refit(rows, search.candidate("NaiveBayes[1.0]")).write().save(path)
    return path


def test_daily_table_grows_by_runs(spark, model, tmp_path):
    data, once, often = data_dir("sf0.01"), str(tmp_path / "once"), str(tmp_path / "often")
    refresh = lambda folder, **more: [tuple(r) for r in sentiment_jobs.daily_sentiment_refresh(spark, data, folder, model, **more).orderBy("day").collect()]
    single, several = refresh(once, cuts=()), refresh(often)
    assert [r[:3] for r in single] == [r[:3] for r in several] and {r[3:] for r in single} == {(1, 1, 0)}
    assert refresh(often) == several
    captured = defaultdict(list)
    for row in first_captured(read_table(spark, data, "statuses"), keep=("received_at",)).collect():
        run = 1 + sum(row["received_at"].astimezone(timezone.utc) >= datetime(2020, m, 1, tzinfo=timezone.utc) for m in (4, 5, 6))
        captured[row["date"].astimezone(timezone.utc).date()].append(run)
    assert [(r[0], r[1], *r[3:]) for r in several] == [(d, len(runs), min(runs), max(runs), sum(x > min(runs) for x in runs)) for d, runs in sorted(captured.items())]


def test_word_effects_follow_the_labels(spark, model):
    rows = search.labelled_rows(read_table(spark, data_dir("sf0.01"), "training_posts")).where("split = 'train'")
    uses, positive = Counter(), Counter()
    for row in tokenizer().transform(rows).collect():
        uses.update(set(row["words"]) - {""})
        positive.update(set(row["words"]) - {""} if row["label"] == 1 else ())
    found = sentiment_jobs.model_word_effects(spark, data_dir("sf0.01"), model).collect()
    assert {r["word"]: (r["train_rows"], r["positive_rows"]) for r in found} == {w: (n, positive[w]) for w, n in uses.items() if n >= 5}
    share = sum(r["label"] for r in rows.collect()) / rows.count()
    mean = lambda side: sum(r["probability"] for r in side) / len(side)
    above = [r for r in found if r["positive_rows"] > share * r["train_rows"]]
    assert mean(above) > mean([r for r in found if r not in above])


def test_size_curve_takes_the_saved_winner(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sentiment_jobs, "run_model_search", lambda *a, **b: pytest.fail("searched again"))
    spark.createDataFrame([(1, "NaiveBayes[1.0]"), (2, "RandomForestClassifier[]")], "rank int, candidate string").write.parquet(str(tmp_path / "leaderboard"))
    curve = sentiment_jobs.training_size_curve(spark, data_dir("sf0.001"), str(tmp_path)).orderBy("eighths").collect()
    assert [r["eighths"] for r in curve] == [1, 2, 4, 8] and sorted(r["train_rows"] for r in curve) == [r["train_rows"] for r in curve]
    rows = search.labelled_rows(read_table(spark, data_dir("sf0.001"), "training_posts"))
    assert curve[-1]["train_rows"] == rows.where("split = 'train'").count() and 0.5 < curve[-1]["train_auc"] <= 1

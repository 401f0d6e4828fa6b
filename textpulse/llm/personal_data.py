"""Find personal data in texts: fixed rules, and more spans by weak supervision.

The base rules find e-mail addresses, IPv4 addresses, payment card and phone numbers. Looser
patterns propose further spans (numbers without a country code, cards with a wrong digit,
addresses written with "(at)"). Three labelers vote on every span: its form, a gazetteer (domain
endings, number prefixes) and the words before it. Expectation-maximisation estimates from their
agreement how reliable each is, which gives every pattern of votes a probability; a logistic
span classifier trained on those probabilities decides on the proposed spans. Base spans stay.

Texts are read by built-in functions only. Votes and features take a few hundred combinations,
so estimation and training run on their counts.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from textpulse.llm.common import saved

KINDS = ("email", "ip", "card", "phone")
LOCAL = "[A-Za-z0-9._%+-]"
# Possessive repeats match the same spans as greedy ones here, without recursion or retries.
PATTERNS = {
    "email": rf"(?:(?<!{LOCAL})|\G){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
IP_PARTS = r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"
LOOSE = {
    "email": r"[A-Za-z0-9._%+-]{1,64}+ ?[(\[]at[)\]] ?[A-Za-z0-9-]{1,63}+(?: ?(?:\.|[(\[]dot[)\]]) ?[A-Za-z0-9-]{1,63}+){1,8}+",
    "phone": r"(?<![0-9+.-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])",
}
# What a kind's text must hold for its pattern to match at all.
HINTS = {"email": "@", "phone": "+"}
# Gazetteer: what known values of the kind end or start with.
KNOWN = {
    "email": r"(?i)\b(?:com|org|net|edu|gov|int|io|info|de|fr|es|it|uk|ch|at|nl)$",
    "ip": r"^(?!0*(?:0|10|127|22[4-9]|2[3-5][0-9])\.)",
    "card": r"^[3-6]",
    "phone": r"^(?:\+[1-9]|\(?[2-9])",
}
CUES = {
    "email": r"(?i)mail|contact|write|reach",
    "ip": r"(?i)\bip\b|host|server|address",
    "card": r"(?i)card|visa|credit|debit|pay",
    "phone": r"(?i)phone|\btel|\bcall|mobile|fax|contact",
}
COUNTER_CUES = r"(?i)\b(?:version|isbn|order|invoice|article|serial|ref)\b"
CONTEXT = 40
LABELERS = ("form", "gazetteer", "context")


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _valid(kind: str, match: Column) -> Column:
    digits = _digits(match)
    if kind == "ip":
        return match.rlike(IP_PARTS)
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), F.call_function("luhn_check", digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _spans(text: Column, kind: str, pattern: str, base: bool) -> Column:
    """Spans of one kind with their votes; positions come from the texts between the matches."""
    number = KINDS.index(kind)

    def span(start: Column, before: Column, match: Column) -> Column:
        valid = _valid(kind, match) if base else F.lit(False)
        context = F.substring(before, -CONTEXT, CONTEXT)
        return F.struct(
            start.alias("start"), F.lit(number).alias("kind"), (start + F.length(match)).alias("end"), valid.alias("base"),
            F.when(valid, 1).otherwise(-1 if base else 0).alias("form"),
            F.when(match.rlike(KNOWN[kind]), 1).otherwise(-1).alias("gazetteer"),
            F.when(context.rlike(CUES[kind]), 1).when(context.rlike(COUNTER_CUES), -1).otherwise(0).alias("context"),
            F.least(F.length(match) / 8, F.lit(3)).cast("int").alias("length"),
        )

    def proposed(match: Column) -> Column:
        """Failed matches worth a vote: card numbers of the right length."""
        if not base:
            return F.lit(True)
        return F.length(_digits(match)).between(12, 19) if kind == "card" else _valid(kind, match)

    empty = F.array().cast("array<struct<start:int,kind:int,end:int,base:boolean,form:int,gazetteer:int,context:int,length:int>>")
    pairs = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")))
    walked = F.aggregate(
        pairs,
        F.struct(F.lit(0).alias("at"), empty.alias("found")),
        lambda done, x: F.struct(
            (done["at"] + F.length(x["gap"]) + F.coalesce(F.length(x["match"]), F.lit(0))).alias("at"),
            F.when(x["match"].isNotNull() & proposed(x["match"]), F.concat(done["found"], F.array(span(done["at"] + F.length(x["gap"]), x["gap"], x["match"])))).otherwise(done["found"]).alias("found"),
        ),
    )
    if not base:
        possible = text.rlike(pattern)
    else:
        possible = F.contains(text, F.lit(HINTS[kind])) if kind in HINTS else text.rlike(pattern)
    return F.when(possible, walked["found"]).otherwise(empty)


def estimate_reliability(votes: dict[tuple, int], rounds: int = 50) -> dict[tuple, float]:
    """Probability that a span is personal data for each pattern of votes, by expectation-maximisation.

    ``votes`` counts patterns ``(kind, vote, vote, vote)``. Labelers err independently given the
    truth; their rates of voting 1, 0 and -1 in either case, and each kind's share of true spans,
    are re-estimated until they settle. It starts from the majority of the votes.
    """
    truth = {v: 1 / (1 + math.exp(-1.5 * sum(v[1:]))) for v in votes}
    for _ in range(rounds):
        rates = defaultdict(lambda: 1.0)  # one added to every count
        share = defaultdict(lambda: [1.0, 1.0])
        for v, n in votes.items():
            for y, p in ((1, truth[v]), (0, 1 - truth[v])):
                share[v[0]][y] += n * p
                for labeler, vote in enumerate(v[1:]):
                    rates[labeler, vote, y] += n * p
        for v in votes:
            odds = math.log(share[v[0]][1] / share[v[0]][0])
            for labeler, vote in enumerate(v[1:]):
                one, zero = (rates[labeler, vote, y] / sum(rates[labeler, k, y] for k in (-1, 0, 1)) for y in (1, 0))
                odds += math.log(one / zero)
            truth[v] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return truth


def features(span: dict) -> list[tuple]:
    """Names of the features that a span has: its kind, its length and each vote."""
    return [("level",), ("kind", span["kind"]), ("length", span["length"]), *((x, span[x]) for x in LABELERS)]


def train_classifier(counts: list[Row], rounds: int = 400, rate: float = 1.0) -> dict[tuple, float]:
    """Weights of the span classifier: logistic regression on the estimated probabilities."""
    pattern = lambda r: (r["kind"], *(r[x] for x in LABELERS))
    votes: dict[tuple, int] = defaultdict(int)
    for r in counts:
        votes[pattern(r)] += r["n"]
    truth, total = estimate_reliability(votes), max(1, sum(votes.values()))
    rows = [(features(r), truth[pattern(r)], r["n"] / total) for r in counts]
    weights: dict[tuple, float] = defaultdict(float)
    for _ in range(rounds):
        step: dict[tuple, float] = defaultdict(float)
        for names, p, share in rows:
            guess = 1 / (1 + math.exp(-sum(weights[x] for x in names)))
            for x in names:
                step[x] += share * (p - guess)
        for x, g in step.items():
            weights[x] += rate * (g - 1e-4 * weights[x])
    return dict(weights)


def _odds(span: Column, weights: dict[tuple, float]) -> Column:
    score = F.lit(weights.get(("level",), 0.0))
    for name, *value in weights:
        if value:
            score = score + F.when(span[name] == value[0], weights[name, value[0]]).otherwise(0.0)
    return score


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of every whole text, one row per document.

    Returns ``doc_id``, counts of the base spans (``n_email``, ``n_ip``, ``n_card``, ``n_phone``),
    ``base_sha256`` of their list ``kind:start:end,...`` (code points, end exclusive) and ``spans``,
    the same list with the classifier's spans. NULL texts count as empty; repeated rows give
    repeated results; other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = [_spans(text, kind, PATTERNS[kind], True) for kind in KINDS] + [_spans(text, kind, p, False) for kind, p in LOOSE.items()]
    rows = saved(docs.select("doc_id", F.array_sort(F.concat(*found)).alias("spans")), "personal-data")
    counts = rows.select(F.explode("spans").alias("s")).groupBy(*[F.col(f"s.{c}").alias(c) for c in ("kind", *LABELERS, "length")]).agg(F.count("*").alias("n")).collect()
    weights = train_classifier(counts)

    base = F.filter("spans", lambda s: s["base"])
    apart = lambda s: ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
    kept = F.filter("spans", lambda s: s["base"] | ((_odds(s, weights) >= 0) & apart(s)))
    of_kind = lambda k: F.size(F.filter("base", lambda s: s["kind"] == k)).cast("long").alias(f"n_{KINDS[k]}")
    return rows.withColumn("base", base).select("doc_id", *map(of_kind, range(len(KINDS))), F.sha2(_listed(F.col("base")), 256).alias("base_sha256"), _listed(kept).alias("spans"))

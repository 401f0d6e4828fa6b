"""Toxicity scores from a bidirectional gated recurrent network with attention pooling.

A text is read in windows of ``WINDOW`` words, each starting ``STRIDE`` words after the last, so
every word is read and no phrase is cut. A word enters as a learned vector (frequent words) next
to the mean of the vectors of its letter triples, which also covers spellings never seen. The
attention weighs the words of a window; the document takes its most toxic window.

Labels exist for whole documents only, so training alternates: the network picks the windows
that speak most for each document's toxicity, then learns from those. It is fitted in numpy on
a bounded sample of labelled documents (``SAMPLE`` of each class); scoring covers all texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from textpulse.llm.common import id_fold, plain_words

WINDOW, STRIDE = 32, 24
WIDTH, HIDDEN = 8, 8
TRIPLES = 1 << 13
SAMPLE = 1500
VOCABULARY, LEAST_DOCUMENTS = 20_000, 4
# Empty texts added to the sample as clean ones, so that a text without words scores low.
EMPTY = 50
ROUNDS, LEAST_STEPS, BATCH, RATE = 4, 30, 256, 0.01
# Distinct words a worker keeps prepared, and words scored at once: a whole number of strides and the rest
# of a window, so that the parts of a very long text have the windows that it has as a whole.
PREPARED, AT_ONCE = 60_000, 1000 * STRIDE + WINDOW - STRIDE


def triples(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed letter triples of the words (with a space at both ends), and the word of each."""
    text = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8).astype(np.uint64)
    code = text[:-2] << np.uint64(16) | text[1:-1] << np.uint64(8) | text[2:]
    word = np.cumsum(text[:-2] == 32) - 1
    inside = text[1:-1] != 32
    return ((code * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(51)).astype(np.int64)[inside], word[inside]


def window_starts(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and text of every window, for texts of the given sizes laid end to end."""
    count = np.maximum(1, -(-(sizes - WINDOW) // STRIDE) + 1)
    text = np.repeat(np.arange(len(sizes)), count)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    return (np.cumsum(sizes) - sizes)[text] + nth * STRIDE, text


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(np.minimum(-x, 80)))


class Network:
    """The network's weights, its forward pass and its gradients."""

    def __init__(self, vocabulary: list[bytes], seed: int = 7):
        r = np.random.default_rng(seed)
        draw = lambda *shape: (r.standard_normal(shape) * 0.3).astype(np.float32)
        self.index = {w: i + 1 for i, w in enumerate(vocabulary)}
        self.p = {
            "word": draw(len(vocabulary) + 1, WIDTH), "triple": draw(TRIPLES, WIDTH), "enter": draw(2, 2 * WIDTH, 3 * HIDDEN), "bias": np.zeros((2, 1, 3 * HIDDEN), np.float32),
            "again": draw(2, HIDDEN, 3 * HIDDEN), "attend": draw(2 * HIDDEN), "out": draw(2 * HIDDEN), "level": np.zeros(1, np.float32),
        }
        self.scale = (1.0, 0.0)

    def vectors(self, words: list[bytes]) -> np.ndarray:
        """Each word's input: its own vector beside the mean of its triples'."""
        if not words:
            return np.zeros((0, 2 * WIDTH), np.float32)
        ids, word = triples(words)
        size = np.bincount(word, minlength=len(words))
        starts = np.cumsum(size) - size
        mean = np.add.reduceat(self.p["triple"][ids], starts) / size[:, None]
        own = self.p["word"][[self.index.get(w, 0) for w in words]]
        return np.concatenate([own, mean], 1).astype(np.float32)

    def forward(self, projected: np.ndarray, slots: np.ndarray, real: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Toxicity logits of windows.

        ``projected``: words' inputs for both directions (2, words, 3 * HIDDEN); ``slots``: the
        row of each window's words (time, windows); ``real``: whether there is a word.
        """
        p, h = self.p, np.zeros((2, slots.shape[1], HIDDEN), np.float32)
        states = np.empty((len(slots), *h.shape), np.float32)
        mask = np.stack([real, real[::-1]], 1)[..., None]
        x = np.empty((*h.shape[:2], 3 * HIDDEN), np.float32)
        for t in range(len(slots)):
            np.take(projected[0], slots[t], 0, x[0], "clip")
            np.take(projected[1], slots[-1 - t], 0, x[1], "clip")
            back = np.matmul(h, p["again"])
            gates = sigmoid(x[..., : 2 * HIDDEN] + back[..., : 2 * HIDDEN])
            z, r = gates[..., :HIDDEN], gates[..., HIDDEN:]
            new = np.tanh(x[..., 2 * HIDDEN :] + r * back[..., 2 * HIDDEN :])
            after = (new + z * (h - new)) * mask[t]
            if keep is not None:
                keep.append((h, back, z, r, new, mask[t]))
            h = states[t] = after
        both = np.concatenate([states[:, 0], states[::-1, 1]], 2)
        weight = np.where(real, both @ p["attend"], -1e9)
        weight = np.exp(weight - weight.max(0))
        weight /= weight.sum(0)
        pooled = (weight[..., None] * both).sum(0)
        if keep is not None:
            keep.append((both, weight, pooled))
        return pooled @ p["out"] + p["level"][0]

    def project(self, vectors: np.ndarray) -> np.ndarray:
        return np.matmul(vectors, self.p["enter"]) + self.p["bias"]

    def gradients(self, vectors: np.ndarray, slots: np.ndarray, real: np.ndarray, target: np.ndarray) -> tuple[dict, np.ndarray]:
        """Gradients of the mean log loss, and those of the word inputs. ``slots``: (time, windows) rows of ``vectors``."""
        p, keep, g = self.p, [], {}
        x = vectors[slots]
        both_x = np.stack([x, x[::-1]])
        logit = self.forward(self.project(vectors), slots, real, keep)
        both, weight, pooled = keep.pop()
        d = (sigmoid(logit) - target) / len(target)
        g["out"], g["level"] = pooled.T @ d, np.array([d.sum()])
        dpool = d[:, None] * p["out"]
        spread = (both * dpool).sum(2)
        dweight = weight * (spread - (weight * spread).sum(0))
        g["attend"] = np.einsum("tb,tbh->h", dweight, both)
        dboth = weight[..., None] * dpool + dweight[..., None] * p["attend"]
        dstates = np.stack([dboth[..., :HIDDEN], dboth[::-1, :, HIDDEN:]], 1)
        dx, dh = np.empty((2, *slots.shape, 3 * HIDDEN), np.float32), np.zeros_like(keep[0][0])
        g["again"] = np.zeros_like(p["again"])
        for t in range(len(keep) - 1, -1, -1):
            h, back, z, r, new, mask = keep[t]
            dh = (dh + dstates[t]) * mask
            dnew = dh * (1 - z) * (1 - new * new)
            dz, dr = dh * (h - new) * z * (1 - z), dnew * back[..., 2 * HIDDEN :] * r * (1 - r)
            dx[:, t] = np.concatenate([dz, dr, dnew], 2)
            dback = np.concatenate([dz, dr, dnew * r], 2)
            g["again"] += np.matmul(h.transpose(0, 2, 1), dback)
            dh = dh * z + np.matmul(dback, p["again"].transpose(0, 2, 1))
        g["enter"], g["bias"] = np.einsum("dtbi,dtbo->dio", both_x, dx), dx.sum((1, 2))[:, None]
        dboth_x = np.einsum("dtbo,dio->dtbi", dx, p["enter"])
        return g, dboth_x[0] + dboth_x[1, ::-1]


class Scorer:
    """Scores texts by their most toxic window, keeping prepared words between calls."""

    def __init__(self, network: Network):
        self.network = network
        self._clear()

    def _clear(self) -> None:
        self.known: dict[bytes, int] = {}
        self.ready = np.zeros((2, 1, 3 * HIDDEN), np.float32) + self.network.p["bias"]

    def windows(self, lists: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Logit, first word and text of every window."""
        if len(self.known) > PREPARED:
            self._clear()
        words = [w for x in lists for w in x]
        found = list(map(self.known.get, words))
        if None in found:
            fresh = list(dict.fromkeys([w for w, row in zip(words, found) if row is None]))
            self.known.update(zip(fresh, range(len(self.known) + 1, len(self.known) + 1 + len(fresh))))
            self.ready = np.concatenate([self.ready, self.network.project(self.network.vectors(fresh))], 1)
            found = [self.known[w] if row is None else row for w, row in zip(words, found)]
        rows = np.array(found, np.int64)
        sizes = np.array([len(x) for x in lists])
        starts, text = window_starts(sizes)
        place = starts + np.arange(WINDOW)[:, None]
        real = place < np.cumsum(sizes)[text]
        slots = np.where(real, np.append(rows, 0)[np.minimum(place, len(rows))], 0)
        return self.network.forward(self.ready, slots, real), starts, text

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Calibrated probability that each text is toxic."""
        best: list[float] = []
        lists: list[list[bytes]] = []
        waiting = 0
        for i, text in enumerate(texts):
            words = plain_words((text or "").encode())
            if len(words) > AT_ONCE:  # a very long text is read in parts that overlap by a window
                parts = [words[a : a + AT_ONCE] for a in range(0, len(words) - WINDOW + STRIDE, AT_ONCE - WINDOW + STRIDE)]
                best += self._best(lists) if lists else []
                best.append(max(self._best([part])[0] for part in parts))
                lists, waiting = [], 0
                continue
            lists.append(words)
            waiting += len(words)
            if waiting >= AT_ONCE:
                best += self._best(lists)
                lists, waiting = [], 0
        best += self._best(lists) if lists else []
        slope, level = self.network.scale
        return sigmoid(slope * np.array(best, np.float64) + level)

    def _best(self, lists: list[list[bytes]]) -> list[float]:
        logits, _, text = self.windows(lists)
        return np.maximum.reduceat(logits, np.flatnonzero(np.diff(text, prepend=-1))).tolist()


def fit(texts: list[str | None], toxic: list[int], toxic_share: float = 0.1, seed: int = 7) -> Network:
    """Train on whole labelled texts. ``toxic_share``: the share of toxic texts where scores will be used."""
    texts, toxic = [*texts, *[""] * EMPTY], [*toxic, *[0] * EMPTY]
    lists, y = [plain_words((t or "").encode()) for t in texts], np.array(toxic, np.float32)
    seen = [Counter(w for words, label in zip(lists, toxic) if label == k for w in set(words)) for k in (0, 1)]
    both = seen[0] + seen[1]
    network = Network([w for w, n in both.most_common(VOCABULARY) if n >= LEAST_DOCUMENTS], seed)
    if len(set(toxic)) < 2:
        network.scale = (0.0, -4.0)
        return network
    share = [max(1, int((y == k).sum())) for k in (0, 1)]
    odds = {w: np.log((seen[1][w] + 0.5) / share[1]) - np.log((seen[0][w] + 0.5) / share[0]) for w in both}
    words = list(both)
    place = {w: i for i, w in enumerate(words)}
    ids, owner = triples(words)
    rng = np.random.default_rng(seed)
    state = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in network.p.items()}
    step = 0
    own = np.array([network.index.get(w, 0) for w in words])
    size = np.bincount(owner, minlength=len(words))
    first = np.cumsum(size) - size
    sizes = np.array([len(x) for x in lists])
    starts, text = window_starts(sizes)
    rows = np.array([place[w] for x in lists for w in x] + [0])
    evidence = np.concatenate(([0], np.cumsum([max(0.0, odds[words[i]]) ** 2 for i in rows[:-1]])))
    ends = np.cumsum(sizes)[text]
    score = evidence[np.minimum(starts + WINDOW, ends)] - evidence[np.minimum(starts, ends)]
    for _ in range(ROUNDS):
        order = np.lexsort((-score, text))
        rank = np.arange(len(order)) - np.repeat(np.flatnonzero(np.diff(text, prepend=-1)), np.bincount(text))
        chosen = order[rank < np.where(y[text[order]] > 0, 1, 2)]
        chosen = np.concatenate([chosen, rng.choice(np.flatnonzero(y[text] == 0), len(lists))])
        # a small sample is read several times a round
        chosen = np.tile(chosen, max(1, LEAST_STEPS * BATCH // len(chosen)))
        for part in np.array_split(rng.permutation(chosen), max(1, len(chosen) // BATCH)):
            at = starts[part] + np.arange(WINDOW)[:, None]
            real = at < ends[part]
            used, slots = np.unique(np.where(real, rows[np.minimum(at, len(rows) - 1)], 0), return_inverse=True)
            grams = np.concatenate([np.arange(first[w], first[w] + size[w]) for w in used])
            cut = np.cumsum(size[used]) - size[used]
            vectors = np.concatenate([network.p["word"][own[used]], np.add.reduceat(network.p["triple"][ids[grams]], cut) / size[used, None]], 1).astype(np.float32)
            g, dx = network.gradients(vectors, slots.reshape(at.shape), real, y[text[part]])
            dvec = np.zeros((len(used), 2 * WIDTH), np.float32)
            np.add.at(dvec, slots.ravel(), (dx * real[..., None]).reshape(-1, 2 * WIDTH))
            g["word"], g["triple"] = np.zeros_like(network.p["word"]), np.zeros_like(network.p["triple"])
            np.add.at(g["word"], own[used], dvec[:, :WIDTH])
            np.add.at(g["triple"], ids[grams], np.repeat(dvec[:, WIDTH:] / size[used, None], size[used], 0))
            step += 1
            for k, v in network.p.items():  # Adam
                m, s = state[k]
                m += 0.1 * (g[k] - m)
                s += 0.01 * (g[k] ** 2 - s)
                v -= (RATE * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
        scorer = Scorer(network)
        best, score = np.full(len(lists), -np.inf), np.empty(len(text), np.float32)
        for lot in np.array_split(np.arange(len(lists)), max(1, int(sizes.sum()) // AT_ONCE)):
            if len(lot):
                logits, _, own_text = scorer.windows([lists[i] for i in lot])
                score[np.searchsorted(text, lot[0]) : np.searchsorted(text, lot[-1], "right")] = logits
                np.maximum.at(best, lot[own_text], logits)
    network.scale = _calibrated(best, y, np.where(y > 0, toxic_share / share[1], (1 - toxic_share) / share[0]))
    return network


def _calibrated(logit: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and level that turn document logits into probabilities (weighted logistic regression)."""
    x = np.stack([np.clip(logit, -30, 30), np.ones_like(logit)], 1)
    w = np.zeros(2)
    for _ in range(50):
        p = sigmoid(x @ w)
        hessian = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        w += np.clip(np.linalg.solve(hessian, x.T @ (weight * (y - p)) - 1e-3 * w), -2, 2)
    return max(0.05, float(w[0])), float(w[1])


def labelled_sample(docs: DataFrame, labels: DataFrame, held_out_fold: int | None, folds: int, per_class: int = SAMPLE) -> tuple[pd.DataFrame, float]:
    """At most ``per_class`` labelled documents of each class, chosen by a hash of the id, and the toxic share."""
    usable = labels.where("toxic in (0, 1)").select("doc_id", "toxic")
    if held_out_fold is not None:
        usable = usable.where(id_fold(F.col("doc_id"), folds) != held_out_fold)
    usable = usable.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = usable.agg(F.avg("toxic")).first()[0] or 0.0
    pick = lambda k: usable.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
    sample = docs.select("doc_id", "text").join(F.broadcast(pick(0).unionAll(pick(1))), "doc_id")
    return sample.toPandas().sort_values(["doc_id", "text"]), min(0.5, max(0.02, share))


def toxicity(text: Column, network: Network) -> Column:
    """Probability that the text is toxic; an empty or NULL text is scored as a window without words."""

    @pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = Scorer(network)
        for texts in batches:
            yield pd.Series(scorer.scores(texts.tolist()), dtype="float64")

    return score(text)


def score_toxicity(docs: DataFrame, labels: DataFrame, held_out_fold: int = 0, folds: int = 5) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` for every document.

    Labels of the held-out fold are never read. Labels other than 0 and 1 are ignored, repeated
    labels of a document count as toxic if one is, and without labels of both classes the score
    is a constant. Repeated documents are scored each.
    """
    sample, share = labelled_sample(docs, labels, held_out_fold, folds)
    network = fit(sample["text"].tolist(), sample["toxic"].tolist(), share)
    scored = docs.select("doc_id", F.coalesce(id_fold(F.col("doc_id"), folds) == held_out_fold, F.lit(False)).alias("held_out"), toxicity(F.col("text"), network).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

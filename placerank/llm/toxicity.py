"""Toxic texts and the sentences that make them so, learned from labels of whole texts.

A text is toxic if one of its sentences is. So a sentence gets a probability from the words and
word parts in it, and the text's is that of at least one toxic sentence among all (noisy-or). Weights are
fitted to labels of texts alone; the sentences that carry the label come out as those of high probability.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placerank.llm.workers import pandas_udf, ship

# Labelled texts of each class to learn from, and the longest that is taken, in bytes.
SAMPLE, SAMPLE_BYTES = 4096, 1 << 15
# Characters in a word part.
PART = 5
# Words and word parts that get a weight, and how far (in standard deviations) they must prefer toxic texts.
SIGNS, PREFERENCE = 4096, 4.0
# Steps of the fit, and how strongly it pulls weights to zero.
STEPS, SHRINK = 400, 1e-4

_SENTENCE = re.compile(r"[^.!?。！？\n]+")
_WORD = re.compile(r"[^\W\d_]+")


class Model(NamedTuple):
    """``base``: log odds of a sentence without signs; ``weights``: what each sign adds."""

    base: float
    weights: dict[str, float]


def signs(word: str) -> set[str]:
    """A lower-case word between brackets, and all its parts."""
    word = f"<{word}>"
    return {word, *(word[i:i + PART] for i in range(len(word) - PART + 1))}


def _sentences(text: str | None) -> list[tuple[re.Match, set[str]]]:
    """The parts of a text between full stops and line ends that hold a word, with their distinct words."""
    found = ((s, {*_WORD.findall(s[0].lower())}) for s in _SENTENCE.finditer(text or ""))
    return [(s, words) for s, words in found if words]


def fit(texts: list[str | None], toxic: np.ndarray, weights: np.ndarray) -> Model:
    """Fit sentence weights to labels of texts (0 or 1), each text counting ``weights`` times."""
    docs, by_word = [[words for _, words in _sentences(t)] for t in texts], {}
    for word in set().union(*(s for d in docs for s in d)):
        by_word[word] = signs(word)
    seen, bad = Counter(), Counter()
    for doc, label in zip(docs, toxic):
        own = set().union(*(by_word[w] for s in doc for w in s))
        seen.update(own)
        if label:
            bad.update(own)
    share = toxic.mean() if len(toxic) else 0.0
    if not 0 < share < 1:
        return Model(-np.inf if not share else np.inf, {})
    above = {s: (bad[s] - n * share) / np.sqrt(n * share * (1 - share) + 1) for s, n in seen.items() if bad[s] > 2}
    chosen = sorted((s for s, z in above.items() if z > PREFERENCE), key=lambda s: (-above[s], s))[:SIGNS]
    place = {s: i for i, s in enumerate(chosen)}
    by_word = {w: [place[s] for s in own if s in place] for w, own in by_word.items()}

    owner, rows, cols = [], [], []
    for i, doc in enumerate(docs):
        for sentence in doc:
            found = [p for w in sentence for p in by_word[w]]
            rows += [len(owner)] * len(found)
            cols += found
            owner.append(i)
    owner, rows, cols = (np.array(x, "i8") for x in (owner, rows, cols))
    weights = weights / weights.sum()
    # Adam on the weighted log loss; all weights are kept at zero or above, since signs only speak for toxicity.
    point, mean, square = np.append(np.zeros(len(chosen)), -4.0), 0.0, 0.0
    for step in range(1, STEPS + 1):
        odds = point[-1] + np.bincount(rows, point[cols], len(owner))
        total = np.bincount(owner, np.logaddexp(0, odds), len(docs)) + 1e-9  # minus the log of no toxic sentence
        slope = weights * np.where(toxic, -1 / np.expm1(np.minimum(total, 500)), 1.0)
        each = slope[owner] / (1 + np.exp(-odds))
        change = np.append(np.bincount(cols, each[rows], len(chosen)) + SHRINK * point[:-1], each.sum())
        mean, square = 0.9 * mean + 0.1 * change, 0.99 * square + 0.01 * change ** 2
        point = point - 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
        point[:-1] = np.maximum(point[:-1], 0)
    return Model(float(point[-1]), {s: float(w) for s, w in zip(chosen, point) if w > 0})


def learn(docs: DataFrame, labels: DataFrame) -> Model:
    """A model from ``labels`` (doc_id, toxic: 0 or 1) of ``docs`` (doc_id, text).

    It learns from ``SAMPLE`` labelled rows of each class at most, picked by a hash of their ids, and leaves texts of more than
    ``SAMPLE_BYTES`` out. Rows without a label or a text are ignored. Classes weigh as in all labels.
    """
    ship(docs.sparkSession)
    sizes = {r["toxic"]: r["count"] for r in labels.where("toxic in (0, 1)").groupBy("toxic").count().collect()}
    picked = [labels.where(F.col("toxic") == c).select("doc_id", F.lit(c).alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)
              for c in (0, 1)]
    sample = (docs.where(F.octet_length("text") <= SAMPLE_BYTES).select("doc_id", "text")
              .join(picked[0].unionByName(picked[1]), "doc_id"))

    def train(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "label", "text"])
        toxic = rows["label"].to_numpy() == 1
        counts = np.array([max(1, np.count_nonzero(toxic == c)) for c in (False, True)])
        model = fit(rows["text"].tolist(), toxic, (np.array([sizes.get(0, 0), sizes.get(1, 0)]) / counts)[toxic.astype(int)])
        return pd.DataFrame({"sign": [None, *model.weights], "weight": [model.base, *model.weights.values()]})

    found = {r["sign"]: r["weight"] for r in sample.groupBy().applyInPandas(train, "sign string, weight double").collect()}
    return Model(found.pop(None, -np.inf), found)


class _Scores(defaultdict):
    """What each word adds to its sentence."""

    def __init__(self, weights: dict[str, float]):
        self.weights = weights

    def __missing__(self, word: str) -> float:
        if len(self) > 1_000_000:  # about 100 MB
            self.clear()
        self[word] = score = sum(self.weights.get(s, 0.0) for s in signs(word))
        return score


def score(text: Column, model: Model, threshold: float) -> Column:
    """Struct of the text's ``score`` (0 to 1) and its ``sentences`` (start, end, score) that reach ``threshold``.

    Positions count characters from 0, the end not included. Null and empty texts, and those without a word, score 0.
    """
    @pandas_udf("score double, sentences array<struct<start: int, end: int, score: double>>")
    def judge(texts: pd.Series) -> pd.DataFrame:
        words, totals, located = _Scores(model.weights), [], []
        none = np.logaddexp(0, model.base)
        for text in texts:
            total, found = 0.0, []
            for sentence, own in _sentences(text):
                extra = sum(map(words.__getitem__, own))
                odds = np.logaddexp(0, model.base + extra) if extra else none
                total += odds
                if extra and -np.expm1(-odds) >= threshold:
                    found.append({"start": sentence.start(), "end": sentence.end(), "score": float(-np.expm1(-odds))})
            totals.append(-np.expm1(-total))
            located.append(found)
        return pd.DataFrame({"score": totals, "sentences": pd.Series(located, dtype=object)})
    return judge(text)

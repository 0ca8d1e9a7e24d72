"""Word contexts against counts by brute force, over texts made up for these tests."""

import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from placerank.llm import mixing, phrases


def _texts(n=40):
    rng = random.Random(3)
    texts = [[rng.choice([b"a", b"b", b"c", b"dd"]) for _ in range(rng.randrange(12))] + [b""] for _ in range(n)]
    return texts, np.array([rng.random() < 0.7 for _ in texts])


def test_numbers_survive_packing():
    numbers = np.array([0, 1, 255, 256, 2 ** 40 + 7, 2 ** 62])
    assert phrases.unpack(phrases.pack(numbers)).tolist() == numbers.tolist()
    assert not len(phrases.unpack(phrases.pack(numbers[:0])))


def test_small_numbers_take_few_bytes():
    assert len(phrases.pack(np.arange(250))) <= 251
    assert len(phrases.pack(np.arange(1000) * 60)) <= 2001


def test_counts_are_added_up_in_little_memory(monkeypatch):
    monkeypatch.setattr(phrases, "PIECE_KEYS", 1000)
    rng = np.random.default_rng(4)
    keys = [np.unique(rng.integers(0, 30000, 9000)) for _ in range(12)]
    counts = [rng.integers(0, 9, len(k)) for k in keys]
    want = Counter()
    for k, n in zip(keys, counts):
        want.update(dict(zip(k.tolist(), n.tolist())))
    tracemalloc.start()
    phrases.add_up(keys, counts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [n.tolist() for n in counts] == [[want[x] for x in k.tolist()] for k in keys]
    assert peak < sum(k.nbytes for k in keys)


def test_counts_are_of_other_texts_and_of_what_stands_before():
    texts, learn = _texts()
    line = phrases.Line(texts, 62)
    keys, totals = phrases.asked(line, learn)
    assert (np.diff(keys) > 0).all()
    found = phrases.online_counts(line, learn, totals)

    def grams(text, size):  # a text's last token also stands before its first
        return [tuple(text[(i - back) % len(text)] for back in range(size)) for i in range(len(text))]

    for size in (1, 2, 3):
        want = []
        for at, text in enumerate(texts):
            seen = Counter(g for other, t in enumerate(texts) if other != at and learn[other] for g in grams(t, size))
            for gram in grams(text, size):
                want.append(seen[gram])
                seen[gram] += 1
        assert found[size - 1].tolist() == want


def test_words_after_a_context_form_a_distribution():
    texts, learn = _texts()
    words, total = [b"a", b"b", b"c", b"dd", b""], 0
    line = phrases.Line(texts, 62)
    totals = dict(zip(*(x.tolist() for x in phrases.asked(line, learn))))
    for word in words:  # what may follow at the end of a text that isn't learned from
        asking = phrases.Line([*texts, [b"a", b"b", word, b""]], 62)
        learns = np.append(learn, False)
        counts = np.array([totals.get(k, 0) for k in phrases.asked(asking, learns)[0].tolist()])
        p, _ = phrases.mix(asking, learns, counts, np.full(len(asking.word), 1 / len(words)))
        total += p[-2]
    assert total == pytest.approx(1)


def test_order_matters(spark):
    rng = random.Random(4)
    lines = [" ".join(f"{w}{i}" for w in ("when", "they", "came", "home", "late")) for i in range(30)]
    texts = [" ".join(rng.choice(lines) for _ in range(12)) for _ in range(150)]
    mixed = [" ".join(rng.sample(t.split(), 60)) for t in texts[:20]]
    rows = [(i, t, i >= 20) for i, t in enumerate(texts)] + [(1000 + i, t, False) for i, t in enumerate(mixed)] + [(2000, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, learn boolean")
    few = {r["doc_id"]: r for r in mixing.score_texts(docs).collect()}
    assert len(few) == len(rows) and all(-math.inf < r["score"] < 0 for r in few.values())
    assert all(few[i]["score"] > few[1000 + i]["score"] / 2 for i in range(20))


def test_counts_do_not_depend_on_blocks(spark, monkeypatch):
    texts, learn = _texts()
    rows = [(i, b" ".join(t[:-1]).decode(), bool(use)) for i, (t, use) in enumerate(zip(texts, learn))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, learn boolean")

    def score(rows, line, learn, totals):
        counts = phrases.online_counts(line, learn, totals).sum(axis=0)
        return pd.DataFrame({"doc_id": rows["doc_id"], "n": np.bincount(line.text, counts).astype("i8")})

    def found():
        return {r["doc_id"]: r["n"] for r in phrases.with_totals(docs, 600, mixing.tokens_of, score, "doc_id long, n long").collect()}

    one = found()
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 100)
    monkeypatch.setattr(phrases, "RANGE_KEYS", 20)
    assert len(one) == len(rows) and found() == one

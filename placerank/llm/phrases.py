"""Predicting a word from the one or two words before it, for texts of any number.

Contexts are hashed: a word, a pair and a triple of words each have a key, and a key's count is how often it occurs
in the texts to learn from. The keys have so many bits that few share one, at any size of the corpus.

Texts are dealt into blocks. A block asks for the counts of its keys in sorted lists, one for each range of keys, and
brings its own share of the counts along. Where the lists of a range meet, the shares are added up and each list is
answered in its order. A phrase that every text holds is thus in one list a block, not in one row a text.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placerank.session import saved_alone

# Bytes of text in a block, about; only single texts are longer.
BLOCK_BYTES = 1 << 22
# Keys of a range, about.
RANGE_KEYS = 1 << 22
# Keys of a range that are added up at once, about.
PIECE_KEYS = 1 << 18
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
# A context's count counts up to 2 ** 11; whether it knew the last two words makes four gates of each.
_SIZES, _GATES, _RATIOS = 12, 48, 64


def pack(numbers: np.ndarray) -> bytes:
    """Numbers from 0 as bytes: how many bytes the largest one needs, then so many of each, all lowest bytes first."""
    width = (int(numbers.max(initial=1)).bit_length() + 7) // 8
    return bytes([width]) + numbers.astype("<i8").view("u1").reshape(-1, 8)[:, :width].T.tobytes()


def unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(packed, "u1", offset=1).reshape(packed[0], -1)
    numbers = np.zeros((planes.shape[1], 8), "u1")
    numbers[:, :len(planes)] = planes.T
    return numbers.view("<i8").ravel()


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    out = (a ^ (b >> np.uint64(31))) * _FACTOR + b
    return (out ^ (out >> np.uint64(29))) * _FACTOR


class Line:
    """The tokens of some texts one after another; each text's last token also stands before its first."""

    def __init__(self, texts: list[list[bytes]], bits: int):
        self.sizes = np.array([len(t) for t in texts], "i8")
        tokens = np.empty(self.sizes.sum(), object)
        tokens[:] = list(chain.from_iterable(texts))
        self.word, self.words = pd.factorize(tokens)
        self.text = np.repeat(np.arange(len(texts)), self.sizes)
        ends = np.cumsum(self.sizes)
        self.first = ends - self.sizes
        self.before = np.arange(len(tokens)) - 1
        self.before[self.first] = ends - 1
        one = pd.util.hash_array(self.words, categorize=False)[self.word]
        two = _mixed(one[self.before], one)
        three = _mixed(two[self.before], one ^ _FACTOR)
        # Keys of words, pairs and triples.
        self.keys = np.stack([k >> np.uint64(64 - bits) for k in (one * _FACTOR, two, three)]).view("i8")


def asked(line: Line, learn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys in order, and how often each occurs in texts to learn from."""
    marked = np.sort((line.keys << 1 | learn[line.text]).ravel())
    keys = marked >> 1
    start = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[start], np.add.reduceat(marked & 1, start)


def add_up(keys: list[np.ndarray], counts: list[np.ndarray]) -> None:
    """Replaces each key's count by the sum of its counts in all lists. Each list of ``keys`` is in order, without repeats.

    Piece by piece, since sorting takes several times the memory of what is sorted.
    """
    low, high = min(k[0] for k in keys), max(k[-1] for k in keys) + 1
    step = (high - low) // (sum(map(len, keys)) // PIECE_KEYS + 1) + 1
    bounds = np.arange(low, high + step, step)
    cuts = [np.searchsorted(k, bounds) for k in keys]
    for i in range(len(bounds) - 1):
        parts = [slice(c[i], c[i + 1]) for c in cuts]
        _, place = np.unique(np.concatenate([k[p] for k, p in zip(keys, parts)]), return_inverse=True)
        total = np.bincount(place, np.concatenate([n[p] for n, p in zip(counts, parts)])).astype("i8")[place]
        ends = np.cumsum([p.stop - p.start for p in parts])
        for n, p, found in zip(counts, parts, np.split(total, ends[:-1])):
            n[p] = found


def online_counts(line: Line, learn: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """How often each token's word, pair and triple occur in other texts to learn from and earlier in its own text.

    ``totals`` are the counts of the keys that ``asked`` gives.
    """
    keys, text = line.keys.ravel(), np.tile(line.text, 3)
    order = np.argsort(keys, kind="stable")
    keys, text = keys[order], text[order]
    new = np.append(True, keys[1:] != keys[:-1])
    start = np.flatnonzero(new | np.append(True, text[1:] != text[:-1]))
    length = np.diff(np.append(start, len(keys)))
    own = np.where(learn[text[start]], length, 0)
    counts = np.empty(len(keys), "i8")
    counts[order] = totals[np.cumsum(new) - 1] + np.arange(len(keys)) - np.repeat(start + own, length)
    return counts.reshape(3, -1)


def mix(line: Line, learn: np.ndarray, totals: np.ndarray, alone: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The probability of each token after the words before it, and whether those knew it.

    ``alone`` is its probability without them. The word before, then both words before, are given a weight by a gate:
    how often they occurred, and whether they knew the last two words. The weights are those that suit the texts to
    learn from best, each predicted from the others and from what stands before in itself.
    """
    counts, p, known = online_counts(line, learn, totals), alone, np.zeros(len(alone), "?")
    for order in (1, 2):
        context = counts[order - 1][line.before]
        if order == 2:
            context[line.first] = 0  # nothing stands before the end of the text before
        share = np.minimum(counts[order], context) / np.maximum(context, 1)
        knew = (share > 0)[line.before]
        knew[line.first] = False
        gate = np.minimum(np.log2(1 + context), _SIZES - 1).astype("i8") * 4 + knew * 2 + (knew[line.before] & knew)
        weight = _weights(gate, share, p, (context > 0) & learn[line.text])[gate] * (context > 0)
        p, known = weight * share + (1 - weight) * p, known | (share > 0)
    return p, known


def _weights(gate: np.ndarray, share: np.ndarray, p: np.ndarray, use: np.ndarray) -> np.ndarray:
    """For each gate the weight of ``share`` against ``p`` under which the used tokens are likeliest."""
    ratio = np.clip(np.rint(np.log2(np.maximum(share[use], 1e-30) / p[use]) * 2) + 16, 0, _RATIOS - 1).astype("i8")
    ratio[share[use] == 0] = 0
    n = np.bincount(gate[use] * _RATIOS + ratio, minlength=_GATES * _RATIOS).reshape(_GATES, _RATIOS)
    odds = 2.0 ** ((np.arange(_RATIOS) - 16) / 2)
    odds[0] = 0
    weight = np.full((_GATES, 1), 0.5)
    for _ in range(30):
        weight = ((n * (weight * odds / (weight * odds + 1 - weight))).sum(axis=1, keepdims=True) + 1) / (n.sum(axis=1, keepdims=True) + 2)
    return weight[:, 0]


def with_totals(texts: DataFrame, size: int, tokens_of, score, returns: str) -> DataFrame:
    """``score(rows, line, learn, totals)`` of every block of ``texts`` (doc_id, text, learn), which have ``size`` bytes."""
    bits = min(62, max(16, size.bit_length() + 5))
    split = min(bits, (size // 2 // RANGE_KEYS).bit_length())  # ranges, as a power of two
    blocks = texts.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(size // BLOCK_BYTES + 1)))

    def read(rows: pd.DataFrame) -> tuple[Line, np.ndarray]:
        return Line([tokens_of(t) for t in rows["text"]], bits), rows["learn"].to_numpy("?")

    def ask(rows: pd.DataFrame) -> pd.DataFrame:
        keys, n = asked(*read(rows.sort_values("doc_id")))
        part = keys >> bits - split
        start = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
        return pd.DataFrame({"block": rows["block"].iloc[0], "part": part[start],
                             "steps": [pack(np.diff(k, prepend=k[0] >> bits - split << bits - split)) for k in np.split(keys, start[1:])],
                             "n": [pack(k) for k in np.split(n, start[1:])]})

    def answer(lists: pd.DataFrame) -> pd.DataFrame:
        counts = [unpack(n) for n in lists["n"]]
        add_up([np.cumsum(unpack(s)) for s in lists["steps"]], counts)
        return lists[["block", "part"]].assign(totals=[pack(n) for n in counts])

    def finish(rows: pd.DataFrame, totals: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("doc_id")
        return score(rows, *read(rows), np.concatenate([unpack(t) for t in totals.sort_values("part")["totals"]]))

    # What was asked takes more disk than the texts, so it goes before they are scored.
    totals = saved_alone(blocks.groupBy("block").applyInPandas(ask, "block long, part long, steps binary, n binary")
                         .groupBy("part").applyInPandas(answer, "block long, part long, totals binary"), "totals")
    return blocks.groupBy("block").cogroup(totals.groupBy("block")).applyInPandas(finish, returns)

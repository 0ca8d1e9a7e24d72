"""Removing long word sequences that already occur earlier in the corpus.

Windows are found level by level. At each level only windows that are repeated at one length are
extended to twice that length. Of all short windows inside a longer one, the one with the least
hash stands for it; copies of the longer window share it, so about one window in six has to
be shuffled, and a longer window whose short one is in no other document is out for good.
Repeats within one document are found where the document is.

Windows are told apart by 64-bit hashes while they are candidates. What is removed is decided by a second,
independent hash as well, 128 bits in all, since among very many windows some share 64 bits by chance.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placerank.llm.text import words
from placerank.llm.workers import pandas_udf, ship

# Any odd 64-bit number with well mixed bits.
_FACTOR = 0x9E3779B97F4A7C15
# The keys of the two hashes: any 16 letters.
_KEY, _CHECK_KEY = "candidate window", "confirmed window"


def _grams(tokens: list[bytes], size: int, key: str = _KEY) -> np.ndarray:
    """A 64-bit hash of the ``size`` words from each start."""
    hashes = pd.util.hash_array(np.array(tokens, dtype=object), hash_key=key, categorize=False)
    out, n = np.zeros(max(0, len(tokens) - size + 1), "u8"), max(0, len(tokens) - size + 1)
    for i in range(size if n else 0):
        out = out * np.uint64(_FACTOR) + hashes[i:i + n]
    out ^= out >> np.uint64(32)
    return out * np.uint64(_FACTOR)


def _first_places(pairs: np.ndarray) -> np.ndarray:
    """For every row of two numbers the place of the first row that equals it."""
    order = np.lexsort(pairs.T)
    ordered = pairs[order]
    new = np.ones(len(pairs), "?")
    new[1:] = (ordered[1:] != ordered[:-1]).any(axis=1)
    first = np.zeros(len(pairs), "i8")
    first[order] = order[new][np.cumsum(new) - 1]
    return first


def _stand_ins(grams: np.ndarray, windows: int) -> np.ndarray:
    """For every run of ``windows`` grams the place of its least one."""
    if len(grams) < windows:
        return np.zeros(0, "i8")
    return sliding_window_view(grams, windows).argmin(axis=1) + np.arange(len(grams) - windows + 1)


def _candidates(before: int | None, size: int, longer: int | None):
    """Finds each document's windows of ``size`` words that may be repeated.

    Those are all at the first level, else those whose window of ``before`` words is live, that is
    repeated. If a longer level follows, only windows that stand for a longer one are given, else each
    with its second hash, ``check``.
    """
    def find(batches):
        for batch in batches:
            grams, checks, docs = [np.zeros(0, "u8")], [np.zeros(0, "u8")], [np.zeros(0, "i8")]
            for row in batch.itertuples(index=False):
                if row.text is None:
                    continue
                tokens = words(row.text)
                own = _grams(tokens, size)
                may = np.ones(len(own), "?")
                if before:
                    shorter = _grams(tokens, before)
                    may = np.isin(shorter[_stand_ins(shorter, size - before + 1)].view("i8"), row.live)
                if longer:
                    chosen = np.zeros(len(own), "?")
                    chosen[_stand_ins(own, longer - size + 1)] = True
                    may &= chosen
                if longer:
                    grams.append(np.unique(own[may]))
                elif may.any():
                    pairs = np.stack([own, _grams(tokens, size, _CHECK_KEY)], axis=1)[may]
                    pairs = pairs[_first_places(pairs) == np.arange(len(pairs))]
                    grams.append(pairs[:, 0])
                    checks.append(pairs[:, 1])
                else:
                    continue
                docs.append(np.full(len(grams[-1]), row.doc_id))
            found = pd.DataFrame({"gram": np.concatenate(grams).view("i8"), "doc_id": np.concatenate(docs)})
            yield found if longer else found.assign(check=np.concatenate(checks).view("i8"))
    return find


def earlier_windows(texts: DataFrame, window: int, first_level: int) -> DataFrame:
    """(doc_id, live): a document's ``window``-word windows that a document of smaller ``doc_id`` has too.

    ``live`` holds both hashes of each, one after the other.
    """
    ship(texts.sparkSession)
    level, before, size = texts, None, first_level
    while True:
        longer = min(2 * size, window) if size < window else None
        hashes = ["gram"] if longer else ["gram", "check"]
        found = level.mapInPandas(_candidates(before, size, longer), "gram long, doc_id long" + ("" if longer else ", check long"))
        same = Window.partitionBy(*hashes)
        # One shuffle of the hashes serves both to find the repeated ones and to tell their documents.
        low, high = F.min("doc_id").over(same), F.max("doc_id").over(same)
        again = found.select("*", low.alias("low"), high.alias("high")).where("doc_id > low" if not longer else "low < high")
        live = again.groupBy("doc_id").agg((F.collect_list("gram") if longer else F.flatten(F.collect_list(F.array(*hashes)))).alias("live"))
        if not longer:
            return live
        # A left join shuffles the texts just as the last join does, so that Spark does it once for all.
        level = texts.join(live, "doc_id", "left").select(
            "doc_id", F.when(F.col("live").isNotNull(), F.col("text")).alias("text"), "live")
        before, size = size, longer


def remove_repeats(docs: DataFrame, window: int, first_level: int | None = None) -> DataFrame:
    """Every document with ``repeats``: a struct of ``n_words``, ``n_removed`` and ``kept``, the text without the
    words covered by a window of ``window`` words whose sequence also starts earlier in the corpus.

    ``docs`` needs a unique ``doc_id`` and ``text``; all its columns stay as they are (an own ``repeats`` is
    replaced). Windows are judged on the input, never on what is left. ``kept`` joins the words by
    single spaces; null and empty texts have no words. Search starts at windows of ``first_level``
    words, half of ``window`` if not given.
    """
    first_level = first_level or window // 2
    if not 0 < first_level < window:
        raise ValueError("the first level must be shorter than the window")

    @pandas_udf("n_words long, n_removed long, kept string")
    def cut(texts: pd.Series, lists: pd.Series) -> pd.DataFrame:
        rows = []
        for text, earlier in zip(texts, lists):
            tokens = words(text)
            known = np.zeros((0, 2), "u8") if earlier is None else np.asarray(earlier, "i8").view("u8").reshape(-1, 2)
            pairs = np.concatenate([known, np.stack([_grams(tokens, window), _grams(tokens, window, _CHECK_KEY)], axis=1)])
            starts = (_first_places(pairs) < np.arange(len(pairs)))[len(known):]
            n_removed = 0
            if starts.any():
                edges = np.zeros(len(tokens) + 1, "i8")
                edges[:len(starts)] += starts
                edges[window:] -= starts
                gone = np.cumsum(edges[:-1]) > 0
                tokens, n_removed = [t for t, g in zip(tokens, gone.tolist()) if not g], int(gone.sum())
            rows.append((len(tokens) + n_removed, n_removed, b" ".join(tokens).decode()))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])

    earlier = earlier_windows(docs.select("doc_id", "text"), window, first_level)
    return (docs.join(earlier.withColumnRenamed("live", "_earlier"), "doc_id", "left")
            .withColumn("repeats", cut("text", "_earlier")).drop("_earlier"))

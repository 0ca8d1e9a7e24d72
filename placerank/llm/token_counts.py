"""Token counts of whole texts by a finite-state transducer compiled from the BPE vocabulary.

The transducer reads a word byte by byte. A state holds what later merges can still depend on:
the longest suffix read that may begin a piece, with the last piece of the encoding at each place
in it. Each transition carries the change of the token count, so a word's count is the sum along
its path. States and transitions are compiled when a text first needs them. Natural text needs hundreds of
thousands, so states share their parts and transitions.

Long texts are read in chunks. Past its first cut a chunk's count doesn't depend on where the
previous chunk ended, so a chunk's state map is its first word (still open to the left), a count, and
its last word (open to the right). These maps compose associatively, one after the other.
"""

from __future__ import annotations

from functools import lru_cache
from math import inf

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placerank.llm.bpe import PATTERN, load, split_words
from placerank.llm.workers import pandas_udf

CHUNK_CHARS = 1 << 20
# Distinct words (about 40 MB) and states (about 100 MB with their transitions) that a task remembers before it starts afresh.
TABLE_WORDS, TABLE_STATES = 1 << 18, 1 << 18


class Transducer:
    """Counts the tokens of a word's UTF-8 bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.starts = {piece[:n] for piece in ranks for n in range(len(piece) + 1)}
        self.forget()

    def forget(self) -> None:
        """Start without states."""
        start = (b"", (b"",), (0,))
        self.states, self.entries = [start], {start: (0, 0)}
        self.steps: dict[int, tuple[int, int]] = {}
        self.fitting: dict[int, bool] = {}
        self.shared: dict = {}

    def merge(self, text: bytes) -> list[bytes]:
        """The pieces of a short byte string, by merging the pair of lowest rank again and again."""
        parts = [text[i:i + 1] for i in range(len(text))]
        while len(parts) > 1:
            pairs = list(map(bytes.__add__, parts, parts[1:]))
            ranks = [self.ranks.get(pair, inf) for pair in pairs]
            if (lowest := min(ranks)) == inf:
                break
            i = ranks.index(lowest)
            parts[i:i + 2] = pairs[i:i + 1]
        return parts

    def fits(self, left: bytes, right: bytes) -> bool:
        """Whether the two pieces stay apart when they meet."""
        if not left:
            return True
        pair = self.ranks[left] << 32 | self.ranks[right]
        if (known := self.fitting.get(pair)) is None:
            known = self.fitting[pair] = self.merge(left + right) == [left, right]
        return known

    def compile(self, key: int) -> tuple[int, int]:
        """The transition for ``key`` (state * 256 + byte): next state and change of the token count."""
        suffix, last, counts = self.states[key >> 8]
        suffix += bytes([key & 255])
        # A text is encoded by the only sequence of pieces in which all neighbours fit.
        at = next(i for i in range(len(suffix)) if suffix[i:] in self.ranks and self.fits(last[i], suffix[i:]))
        change = counts[at] + 1
        keep = next(i for i in range(len(suffix) + 1) if suffix[i:] in self.starts)
        piece = self.shared.setdefault(suffix[at:], suffix[at:])
        state = (suffix[keep:], (*last, piece)[keep:], tuple(n - change for n in (*counts, change)[keep:]))
        if (step := self.entries.get(state)) is None:
            state = tuple(self.shared.setdefault(part, part) for part in state)
            step = self.entries[state] = len(self.states), change
            self.states.append(state)
        # Most ways into a state change the count alike.
        self.steps[key] = step = step if step[1] == change else (step[0], change)
        return step

    def count(self, word: bytes) -> int:
        state = total = 0
        for byte in word:
            key = state << 8 | byte
            state, change = self.steps.get(key) or self.compile(key)
            total += change
        return total


class Counter(dict):
    """Token count of each distinct word with its leading space; starts afresh when full."""

    def __init__(self, path: str):
        ranks, special = load(path)
        self.transducer = Transducer(ranks)
        self.special = regex.compile("|".join(map(regex.escape, special)) or r"(?!)")
        self.cut = regex.compile(PATTERN)

    def count(self, text: str) -> int:
        if len(self.transducer.states) >= TABLE_STATES:
            self.transducer.forget()
        if text[1:].isalpha() and (text[0] == " " or text[0].isalpha()):
            return self.transducer.count(text.encode())
        parts = self.special.split(text)
        return len(parts) - 1 + sum(self.transducer.count(w.encode()) for p in parts for w in self.cut.findall(p))

    def __missing__(self, word: str) -> int:
        if len(self) >= TABLE_WORDS:
            self.clear()
        self[word] = n = self.count(" " + word)
        return n


@lru_cache(maxsize=2)
def _counter(path: str) -> Counter:
    return Counter(path)


def count_tokens(docs: DataFrame, path: str, limit: int, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) of each document's whole text.

    ``docs`` needs a unique ``doc_id`` and ``text``; other columns are ignored. Null and empty texts have
    no tokens. Only counts and the open words at the chunks' ends are shuffled, never texts.
    """
    @pandas_udf("open string, n long, rest string")
    def state_map(chunks: pd.Series) -> pd.DataFrame:
        """First word, count between, last word (null if the chunk has no cut)."""
        counter, out = _counter(path), []
        for chunk in chunks:
            first, *inner = split_words(chunk)
            last = " " + inner.pop() if inner else None
            out.append((first, sum(map(counter.__getitem__, inner)), last))
        return pd.DataFrame(out, columns=["open", "n", "rest"])

    @pandas_udf("long")
    def count_all(lists: pd.Series) -> pd.Series:
        counter = _counter(path)
        return pd.Series([sum(map(counter.count, texts)) for texts in lists], dtype="int64")

    text = F.coalesce("text", F.lit(""))
    starts = F.sequence(F.lit(0), F.greatest(F.length(text) - 1, F.lit(0)), F.lit(chunk_chars))
    chunks = (docs.select("doc_id", text.alias("text"))
              .select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), F.posexplode(
                  F.when(F.length("text") <= chunk_chars, F.array("text"))
                  .otherwise(F.transform(starts, lambda i: F.substring("text", i + 1, F.lit(chunk_chars)))))
                  .alias("chunk", "text")))
    maps = chunks.select("doc_id", "n_bytes", "chunk", state_map("text").alias("map")).select(
        "doc_id", "n_bytes", "chunk", "map.*")
    # Composition in chunk order: a chunk's open word closes the rest that the previous ones left.
    joined = F.aggregate(
        F.sort_array(F.collect_list(F.struct("chunk", "open", "rest"))),
        F.struct(F.array().cast("array<string>").alias("closed"), F.lit("").alias("rest")),
        lambda done, c: F.when(c["rest"].isNull(), F.struct(
            done["closed"].alias("closed"), F.concat(done["rest"], c["open"]).alias("rest"))).otherwise(F.struct(
                F.array_append(done["closed"], F.concat(done["rest"], c["open"])).alias("closed"),
                c["rest"].alias("rest"))),
        lambda done: F.array_append(done["closed"], done["rest"]))
    return (maps.groupBy("doc_id").agg(F.max("n_bytes").alias("n_bytes"), F.sum("n").alias("n"), joined.alias("ends"))
            .select("doc_id", "n_bytes", (F.col("n") + count_all("ends")).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))

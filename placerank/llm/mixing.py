"""A language model that mixes bit predictors by gated logistic weights.

Words are spelled bit by bit, each ended by a space; a single line feed ends a text. Predictors count, for a
bit's context (the last two or three letters, or all of the word so far), how often a zero or a one
followed. Their predictions are combined in the logistic domain with weights that a gate picks by how
often the whole context was seen, and a last table corrects the result by how it turned out before.

The counts are a table of contexts and the letters that followed, as large as the contexts found. Words are
dealt into blocks in their order, so that words of one block share most of their contexts, and each block
gets the counts of its own contexts only.

These contexts end at the word, so the letters are predicted once for each distinct word. Two more predictors,
in ``phrases``, look at the one and the two words before; gated weights mix them with the spelled word's probability.
The most frequent words' costs go to every task; only the others are joined.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import islice
from math import log10

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placerank.llm import phrases
from placerank.llm.workers import ship
from placerank.session import saved_alone

# A text's end among its tokens; no word is empty.
END = b""
ORDERS = (2, 3, None)
# Bytes of distinct words that are scored at once.
BLOCK_BYTES = 1 << 18
# Bytes of a block that give one lesson; only single words are longer.
PIECE_BYTES = 1 << 20
# Bits whose share in the weights is worked out at once.
SLOPE_BITS = 1 << 13
# Bytes of a piece whose counts are looked up at once.
PART_BYTES = 1 << 16
# Most frequent words that every task gets at most: a few megabytes.
COMMON_WORDS = 1 << 17
# So much smoothing that an unseen word still has a share.
ADD = 0.1
# Stands for the probability of a word that isn't common, where the words before are weighed against it.
RARE = 1e-7
_GATES, _STEPS = 12, 24
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def tokens_of(text: str | None) -> list[bytes]:
    """Words with A-Z in lower case, and the end."""
    return [*(text or "").encode().lower().split(), END]


def spelled(tokens: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The tokens' bytes with their ends, the token of each byte, and its place in the token."""
    line = b"".join([t + b" " if t else b"\n" for t in tokens])
    sizes = np.array([len(t) + 1 for t in tokens], "i8")
    token = np.repeat(np.arange(len(tokens)), sizes)
    return np.frombuffer(line, "u1"), token, np.arange(len(line)) - (np.cumsum(sizes) - sizes)[token]


def letter_contexts(tokens: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each byte: its token, its value, and each predictor's context as a number that no other predictor uses."""
    line, token, place = spelled(tokens)
    contexts = []
    for i, order in enumerate(ORDERS[:-1]):
        context = np.zeros(len(line), "u8")
        for back in range(1, order + 1):
            before = np.zeros(len(line), "u8")
            before[back:] = line[:-back] if len(line) > back else []
            context = context * np.uint64(257) + np.where(place >= back, before + np.uint64(1), np.uint64(0))
        contexts.append(context | np.uint64(i << 40))
    whole, here = np.zeros(len(line), "u8"), np.flatnonzero(place == 1)
    while len(here):  # each word's hash grows letter by letter
        whole[here] = (whole[here - 1] + line[here - 1] + np.uint64(1)) * _FACTOR
        whole[here] ^= whole[here] >> np.uint64(29)
        here = here + 1
        here = here[here < len(line)]
        here = here[place[here] > 0]
    return token, line.astype("i8"), np.stack([*contexts, whole | np.uint64(1 << 63)]).view("i8")


def followers(tokens: list[bytes], n: np.ndarray) -> pd.DataFrame:
    """(context, letter, n): how often each letter followed each context in tokens that occur ``n`` times."""
    token, letter, contexts = letter_contexts(tokens)
    rows = pd.DataFrame({"context": contexts.ravel(), "letter": np.tile(letter, len(ORDERS)), "n": np.tile(n[token], len(ORDERS))})
    return rows.groupby(["context", "letter"], as_index=False, sort=False)["n"].sum()


def bit_counts(tokens: list[bytes], counts: pd.DataFrame, size: int = PIECE_BYTES) -> Iterator[tuple[np.ndarray, ...]]:
    """For each bit: its token, its value, its place in the byte so far, and the zeros and ones that each predictor saw.

    ``counts`` (context, letter, n) has each letter of a context once. The bits come in pieces of ``size`` bytes.
    """
    token, letter, contexts = letter_contexts(tokens)
    counts = counts.sort_values(["context", "letter"])
    known, own = np.unique(counts["context"].to_numpy("i8"), return_inverse=True)
    keys, sums = own * 256 + counts["letter"].to_numpy("i8"), np.concatenate([[0], np.cumsum(counts["n"].to_numpy("i8"))])
    for at in range(0, len(letter), size):
        yield _bits(token[at:at + size], letter[at:at + size], contexts[:, at:at + size], known, keys, sums)


def _bits(token: np.ndarray, letter: np.ndarray, contexts: np.ndarray, known: np.ndarray, keys: np.ndarray,
          sums: np.ndarray) -> tuple[np.ndarray, ...]:
    place = np.searchsorted(known, contexts)
    place[np.append(known, 0)[place] != contexts] = len(known)  # where nothing was seen
    asked, back = np.unique(place * 256 + letter, return_inverse=True)

    low, seen = asked & ~255, np.zeros((len(asked), 8, 2), "f4")
    below, above = sums[np.searchsorted(keys, low)], sums[np.searchsorted(keys, low + 256)]
    for i in range(8):  # letters that begin with the same bits are neighbours
        half = low + (128 >> i)
        middle, one = sums[np.searchsorted(keys, half)], asked >> 7 - i & 1 == 1
        seen[:, i, 0], seen[:, i, 1] = middle - below, above - middle
        low, below, above = np.where(one, half, low), np.where(one, middle, below), np.where(one, above, middle)
    # Each count's bits lie side by side, which makes all that follows faster.
    found = np.empty((2, len(ORDERS), len(letter), 8), "f4")
    for i, places in enumerate(back.reshape(contexts.shape)):
        found[:, i] = seen[places].transpose(2, 0, 1)
    seen = found.reshape(2, len(ORDERS), -1).transpose(2, 0, 1)
    bits = (letter[:, None] >> np.arange(7, -1, -1) & 1).ravel()
    return np.repeat(token, 8), bits, ((256 | letter)[:, None] >> np.arange(8, 0, -1)).ravel(), seen


def _squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _inputs(seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The predictions in the logistic domain, and the gate."""
    gate = np.minimum(np.log2(1 + (seen[:, 0, -1] + seen[:, 1, -1])), _GATES - 1).astype("i8")
    return np.log((seen[:, 1] + 0.02) / (seen[:, 0] + 0.02)), gate


def _slopes(x: np.ndarray, n: np.ndarray, bits: np.ndarray, w: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How sure bits that occur ``n`` times are of the weights ``w``, and where they pull them; few at a time, to stay in the cache."""
    sure, slope = np.zeros((len(w), len(w))), np.zeros(len(w))
    for at in range(0, len(bits), SLOPE_BITS):
        here = slice(at, at + SLOPE_BITS)
        own, times = x[:, here].astype("f8"), n[here]
        q = _squash(w @ own)
        sure += own * (times * q * (1 - q)) @ own.T
        slope += own @ (times * (bits[here] - q))
    return sure, slope


class Mixer:
    """Predicts bits from the zeros and ones that the predictors saw.

    What one block of words teaches is an array of sums; ``Mixer`` takes the total over all blocks.
    """

    # For each gate the certainty of its weights and their product with it; then ones and all at each place and step.
    _SHAPES = ((_GATES, len(ORDERS), len(ORDERS)), (_GATES, len(ORDERS)), (256, _STEPS + 1), (256, _STEPS + 1))

    def __init__(self, lessons: np.ndarray | None = None):
        sizes = [int(np.prod(s)) for s in self._SHAPES]
        lessons = np.zeros(sum(sizes)) if lessons is None else lessons
        certainty, pull, ones, seen = (part.reshape(s) for part, s in zip(np.split(lessons, np.cumsum(sizes)[:-1]), self._SHAPES))
        prior = np.eye(len(ORDERS))
        self.weights = np.linalg.solve(certainty + prior, (pull + 1 / len(ORDERS))[:, :, None])[:, :, 0]
        self.turned_out = (np.linspace(0, 1, _STEPS + 1) * 20 + ones) / (seen + 20)

    def mix(self, seen: np.ndarray, node: np.ndarray) -> np.ndarray:
        """The probability of a one."""
        x, gate = _inputs(seen)
        p = _squash(sum(x[:, i] * self.weights[:, i][gate] for i in range(len(ORDERS))))
        return np.clip((p + self.turned_out[node, np.rint(p * _STEPS).astype("i8")]) / 2, 1e-5, 1 - 1e-5)

    @classmethod
    def lessons(cls, tokens: list[bytes], n: np.ndarray, counts: pd.DataFrame) -> np.ndarray:
        """What tokens that occur ``n`` times teach, each predicted from all other occurrences."""
        parts, total = (cls._others(n[token], *bits) for token, *bits in bit_counts(tokens, counts, PART_BYTES)), 0
        while piece := list(islice(parts, PIECE_BYTES // PART_BYTES)):
            total = total + cls._lesson(*(np.concatenate(c, axis=-1) for c in zip(*piece)))
        return total

    @staticmethod
    def _others(n: np.ndarray, bits: np.ndarray, node: np.ndarray, seen: np.ndarray) -> tuple[np.ndarray, ...]:
        """What a lesson needs of each bit, without its own occurrence, in little memory."""
        seen[np.arange(len(bits)), bits] -= 1
        x, gate = _inputs(seen)
        return n.astype("f8"), bits.astype("i1"), node.astype("i2"), x.T, gate.astype("i1")

    @classmethod
    def _lesson(cls, n: np.ndarray, bits: np.ndarray, node: np.ndarray, x: np.ndarray, gate: np.ndarray) -> np.ndarray:
        certainty, pull = np.zeros(cls._SHAPES[0]), np.zeros(cls._SHAPES[1])
        p = np.zeros(len(bits))
        for g in np.unique(gate):
            at = np.flatnonzero(gate == g)
            own, times, bit, w = x[:, at], n[at], bits[at], np.full(len(ORDERS), 1 / len(ORDERS))
            for _ in range(8):  # Newton's method
                sure, slope = _slopes(own, times, bit, w)
                step = np.linalg.solve(sure + np.eye(len(w)), slope - (w - 1 / len(w)))
                w = w + step / max(1, np.abs(step).max())
                if np.abs(step).max() < 1e-3:
                    break
            certainty[g], pull[g], p[at] = sure, sure @ w, _squash(w @ own)
        place = node * (_STEPS + 1) + np.rint(p * _STEPS).astype("i8")
        return np.concatenate([certainty.ravel(), pull.ravel(), *(np.bincount(place, k, 256 * (_STEPS + 1)) for k in (n * bits, n))])

    def cost(self, tokens: list[bytes], counts: pd.DataFrame) -> np.ndarray:
        """The log10 probability of each token."""
        total = np.zeros(len(tokens))
        for token, bits, node, seen in bit_counts(tokens, counts, PART_BYTES):
            p = self.mix(seen, node)
            total += np.bincount(token, np.log10(np.where(bits == 1, p, 1 - p)), len(tokens))
        return total


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n): all tokens of ``docs`` (text, learn), with their number where ``learn`` is true."""
    def count(batches):
        for batch in batches:
            n = Counter()
            for text, learn in zip(batch["text"], batch["learn"]):
                tokens = tokens_of(text)
                n.update(tokens if learn else dict.fromkeys(tokens, 0))
            yield pd.DataFrame({"word": list(n), "n": list(n.values())})
    return docs.mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def word_costs(counts: DataFrame) -> DataFrame:
    """``counts`` (word, n) with ``cost``, each word's log10 probability by a model of the words with ``n`` above 0."""
    size = counts.agg(F.sum(F.octet_length("word") + 1)).first()[0] or 0
    blocks = saved_alone(counts.repartitionByRange(size // BLOCK_BYTES + 1, "word").withColumn("block", F.spark_partition_id()), "blocks")

    def observe(words: pd.DataFrame) -> pd.DataFrame:
        return followers(words["word"].tolist(), words["n"].to_numpy()).assign(block=words["block"].iloc[0])

    # Words without occurrences ask for their contexts too.
    found = saved_alone(blocks.groupBy("block").applyInPandas(observe, "block int, context long, letter short, n long"), "followers")
    total = found.groupBy("context", "letter").agg(F.sum("n").alias("n")).where("n > 0")
    contexts = saved_alone(found.select("block", "context").distinct().join(total, "context"), "contexts")
    both = blocks.groupBy("block").cogroup(contexts.groupBy("block"))

    def learn(words: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
        words = words[words["n"] > 0]
        lessons = Mixer.lessons(words["word"].tolist(), words["n"].to_numpy(), counts) if len(words) else np.zeros(0)
        return pd.DataFrame({"place": np.flatnonzero(lessons), "value": lessons[lessons != 0]})

    lessons = both.applyInPandas(learn, "place int, value double").groupBy("place").agg(F.sum("value").alias("value"))
    lessons = saved_alone(lessons, "lessons").toPandas()
    sums = np.zeros(sum(int(np.prod(s)) for s in Mixer._SHAPES))
    sums[lessons["place"].to_numpy("i8")] = lessons["value"]
    mixer = Mixer(sums)

    def rate(words: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
        return words[["word", "n"]].assign(cost=mixer.cost(words["word"].tolist(), counts))

    return both.applyInPandas(rate, "word binary, n long, cost double")


def common_words(costs: DataFrame) -> DataFrame:
    """The most frequent short words of ``costs``, ``COMMON_WORDS`` at most.

    They are cut off at a power of the fourth root of two, so that tasks send no candidates to the driver but these.
    """
    short = costs.where("n > 0 AND octet_length(word) <= 32").withColumn("level", F.floor(F.log2("n") * 4))
    total, cut = 0, None
    for level, size in sorted(short.groupBy("level").count().collect(), reverse=True):  # 256 rows at most
        total += size
        if total > COMMON_WORDS:
            break
        cut = level
    return short.where(F.col("level") >= F.lit(cut).cast("bigint")).drop("level")


def score_texts(docs: DataFrame) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) of every text.

    ``docs`` needs a unique ``doc_id``, ``text`` and ``learn``, true where the model may learn from the text; other
    columns are ignored. Tokens are the words, A-Z lower-cased, and one end; null counts as empty. Scores
    are log10 probabilities: ``base_score`` by smoothed word frequencies, ``score`` by the mixed
    predictors. What words follow each other is learned from all other texts and from what stands before in the same
    one, so a text that occurs twice scores far higher than one that occurs once. Without any text to learn
    from, ``base_score`` is null.
    """
    spark = docs.sparkSession
    ship(spark)
    counts = saved_alone(word_counts(docs.select("text", F.coalesce("learn", F.lit(False)).alias("learn"))), "words")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    below = log10(total + ADD * (distinct + 1)) if total else None

    costs = saved_alone(word_costs(counts), "costs")
    top = common_words(costs).toPandas()
    common = spark.sparkContext.broadcast(({w: i for i, w in enumerate(top["word"])}, top["n"].to_numpy(), top["cost"].to_numpy()))

    def look_up(texts: pd.DataFrame, line: phrases.Line, learn: np.ndarray, totals: np.ndarray) -> pd.DataFrame:
        """One row of sums for each text, and one for each of its words that isn't common."""
        places, n, cost = common.value
        place = np.array([places.get(w, -1) for w in line.words], "i8")[line.word]
        rare, n, cost = place < 0, np.append(n, 0)[place], np.append(cost, 0.0)[place]
        # Rare words are so unlikely on their own that where the words before know them, only those count.
        p, known = phrases.mix(line, learn, totals, np.where(rare, RARE, 10 ** cost))
        alone = rare & ~known
        cost = np.log10(np.where(alone, p / RARE, p))
        doc = texts["doc_id"].to_numpy()
        sums = [np.bincount(line.text, x, len(doc)) for x in ((n > 0) & ~rare, np.where(rare, 0, np.log10(n + ADD)), cost)]
        all_words = pd.DataFrame({"doc_id": doc, "word": None, "k": line.sizes, "spelled": 0, "known": sums[0].astype("i8"),
                                  "base": sums[1], "cost": sums[2]})
        each, back, k = np.unique(line.text[rare] * len(line.words) + line.word[rare], return_inverse=True, return_counts=True)
        rare_words = pd.DataFrame({"doc_id": doc[each // len(line.words)], "word": line.words[each % len(line.words)], "k": k,
                                   "spelled": np.bincount(back, alone[rare], len(each)).astype("i8"), "known": 0, "base": 0.0, "cost": 0.0})
        return pd.concat([all_words, rare_words]) if len(each) else all_words

    # Sums get a key that matches no word, a different one for each text, lest all nulls meet in one task.
    texts = docs.select("doc_id", "text", F.coalesce("learn", F.lit(False)).alias("learn"))
    size = docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1)).first()[0] or 0
    rows = (phrases.with_totals(texts, size, tokens_of, look_up,
                                "doc_id long, word binary, k long, spelled long, known long, base double, cost double")
            .withColumn("key", F.coalesce("word", F.concat(F.lit(" "), F.col("doc_id").cast("string")).cast("binary"))))
    joined = rows.join(costs.select(F.col("word").alias("key"), "n", F.col("cost").alias("each")), "key", "left")
    sums, rare = F.col("word").isNull(), F.col("word").isNotNull()
    return joined.groupBy("doc_id").agg(
        F.sum(F.when(sums, F.col("k"))).alias("n_tokens"),
        F.sum(F.when(sums, F.col("known")).when(F.col("n") > 0, F.col("k")).otherwise(0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.sum(F.when(rare, F.col("k") * F.log10(F.col("n") + ADD)).otherwise(F.col("base")))
         - F.sum(F.when(sums, F.col("k"))) * F.lit(below).cast("double")).alias("base_score"),
        F.sum(F.when(rare, F.col("spelled") * F.col("each")).otherwise(F.col("cost"))).alias("score"))

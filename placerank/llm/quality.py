"""Rules that reject low-quality texts, run as a short-circuit cascade.

Every rule is timed on a sample. The cascade then runs the rules that reject most texts per
second first, and stops at a text's first rejection. A text is kept if no rule rejects it, so the
order changes the cost and never the verdict.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable
from functools import cached_property

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placerank.llm.text import words
from placerank.llm.workers import pandas_udf, ship

BLANKS = " \t\n\v\f\r"
# Symbols that markup, tables and broken text leave behind.
SYMBOLS = "#*$%&|<>"
# About so many documents are timed to order the rules.
SAMPLE_DOCS = 1000


class Text:
    """A text with its counts, each made when first asked for."""

    def __init__(self, text: str | None):
        self.text = text or ""

    @cached_property
    def words(self) -> list[bytes]:
        return words(self.text)

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Code points in words."""
        return len(self.text) - sum(map(self.text.count, BLANKS))

    @cached_property
    def n_symbols(self) -> int:
        return sum(map(self.text.count, SYMBOLS))

    @cached_property
    def lines(self) -> list[str]:
        """Lines with at least one word."""
        return [line for line in self.text.split("\n") if line.strip(BLANKS)]

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines equal to an earlier one."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside three-word windows that occur twice or more in the text, the first included."""
        grams = list(zip(self.words, self.words[1:], self.words[2:]))
        if len(set(grams)) == len(grams):
            return 0
        times, covered, end = Counter(grams), 0, 0
        for i, gram in enumerate(grams):
            if times[gram] > 1:
                covered += i + 3 - max(i, end)
                end = i + 3
        return covered

    @cached_property
    def n_letter_words(self) -> int:
        """Words with a letter in them; any byte beyond ASCII counts as one."""
        return sum(not word.isascii() or word.upper() != word.lower() for word in self.words)


Rule = Callable[[Text], bool]

# Each says whether it rejects a text.
RULES: dict[str, Rule] = {
    "under 50 words": lambda t: t.n_words < 50,
    "over half the words repeated": lambda t: 100 * t.n_repeat_words > 50 * t.n_words,
    "over one symbol in ten words": lambda t: 10 * t.n_symbols > t.n_words,
    "over half the lines repeated": lambda t: 2 * t.n_dup_lines > len(t.lines),
    "under 70 % of the words with a letter": lambda t: 10 * t.n_letter_words < 7 * t.n_words,
    "mean word length outside 3 to 10": lambda t: not 3 * t.n_words <= t.word_chars <= 10 * t.n_words,
}
BASE = list(RULES)[:2]


def order_rules(docs: DataFrame, rules: dict[str, Rule], sample_docs: int = SAMPLE_DOCS) -> list[str]:
    """Rule names, by texts rejected per second on a sample of about ``sample_docs`` documents."""
    ship(docs.sparkSession)
    every = max(1, docs.count() // sample_docs)

    def measure(batches):
        seconds, rejected = Counter(), Counter()
        for batch in batches:
            for text in batch["text"]:
                for name, rule in rules.items():
                    fresh, began = Text(text), time.perf_counter()
                    rejected[name] += rule(fresh)
                    seconds[name] += time.perf_counter() - began
        yield pd.DataFrame({"name": list(rules), "seconds": [float(seconds[r]) for r in rules],
                            "rejected": [rejected[r] for r in rules]})

    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0).select("text")
    found = (sample.mapInPandas(measure, "name string, seconds double, rejected long")
             .groupBy("name").agg(F.sum("seconds").alias("seconds"), F.sum("rejected").alias("rejected")).collect())
    gain = {r["name"]: r["rejected"] / max(r["seconds"], 1e-9) for r in found}
    return sorted(rules, key=lambda name: -gain.get(name, 0))


def judge(docs: DataFrame, rules: dict[str, Rule] = RULES, counts: tuple[str, ...] = ()) -> DataFrame:
    """Every document with ``quality``: a struct of ``kept`` and the named ``counts`` of ``Text``.

    ``docs`` needs ``doc_id`` and ``text``; all its columns stay as they are (an own ``quality`` is
    replaced). A null text is judged as an empty one, equal texts get equal verdicts.
    """
    cascade = [rules[name] for name in order_rules(docs, rules)]
    columns = ["kept", *counts]

    @pandas_udf("kept boolean" + "".join(f", {name} long" for name in counts))
    def verdict(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in map(Text, texts):
            kept = not any(rule(text) for rule in cascade)
            rows.append((kept, *(getattr(text, name) for name in counts)))
        return pd.DataFrame(rows, columns=columns)

    return docs.withColumn("quality", verdict("text"))

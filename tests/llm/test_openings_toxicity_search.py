"""Shared openings and ranked search against brute force, and toxicity on held-out labels."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from placerank.llm import prefixes, ranked, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _tree(conversations):
    """Nodes by their turns: (conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_words)."""
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
            if depth:
                children[turns[:depth - 1]].add(turns[:depth])
    out = {}
    for node in sorted(members, key=len, reverse=True):
        saved = (len(members[node]) - 1) * len(WORD.findall(node[-1][1])) if node else 0
        out[node] = (min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(children[node]),
                     sum(out[c][5] for c in children[node]) or 1, saved + sum(out[c][6] for c in children[node]))
    return sorted(map(str, out.values()))


def test_shared_openings(spark):
    """Random made-up chats with copies, chats that end inside others, a long one that forks late, and odd turns."""
    rng = random.Random(3)
    turns = [("user", "a b  c"), ("user", ""), ("", "d\te"), ("bot", "a b  c"), ("bot", "x" * 50_000)]
    chats = {i: tuple(rng.choices(turns, k=rng.choice([0, 1, 2, 3, 5]))) for i in range(-40, 260)}
    long = tuple(("user", f"turn {i}") for i in range(40))
    chats |= {900: long, 901: long, 902: long[:6] + (("bot", "leaves"),) + long, 903: long[:4]}
    rows = spark.createDataFrame([(i, [*t]) for i, t in chats.items()], "conv_id long, turns array<struct<role: string, text: string>>")
    tree = prefixes.prefix_tree(rows.withColumn("node", F.lit("clash")))
    found = tree.nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_words").collect()
    assert sorted(str(tuple(r)) for r in found) == _tree(chats)
    ends = defaultdict(list)
    for conv in sorted(chats):
        ends[chats[conv]].append(str(conv))
    assert sorted(r["ids"] for r in prefixes.joined_ids(tree.ends).collect()) == sorted(map(",".join, ends.values()))


def test_openings_of_odd_conversations(spark):
    schema = "conv_id long, turns array<struct<role: string, text: string>>"
    assert prefixes.prefix_tree(spark.createDataFrame([], schema)).nodes.count() == 0
    rows = [(5, None), (6, []), (None, [(None, "a")]), (7, [("", "a")]), (8, [(None, None)])]
    nodes = prefixes.prefix_tree(spark.createDataFrame(rows, schema)).nodes.collect()
    assert sorted((r["conv_id"], r["depth"], r["n_convs"], r["saved_words"]) for r in nodes) == [(5, 0, 5, 1), (7, 1, 2, 1), (8, 1, 1, 0)]


def test_turns_are_gathered_in_order(spark):
    rows = [(1, 2, "b", "z"), (1, None, None, "first"), (1, 2, "b", "a"), (1, 0, "u", None), (2, 1, "u", "x"), (2, 1, "u", "x")]
    found = prefixes.gather_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in found} == {
        1: [("", "first"), ("u", ""), ("b", "a"), ("b", "z")], 2: [("u", "x"), ("u", "x")]}


def _terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def _best(documents, queries, k):
    found = {i: Counter(_terms(t)) for i, t in documents.items() if _terms(t)}
    n, total = len(found), sum(sum(c.values()) for c in found.values())
    holders, out = Counter(t for c in found.values() for t in c), set()
    for item, text in queries.items():
        scores = []
        for doc, counts in found.items():
            length = 10 + 90 * sum(counts.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 8 * length))
                        for t in set(_terms(text)) if t in counts)
            scores += [(-score, doc)] if score else []
        out |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)}
    return out


@pytest.mark.parametrize("segment, block, k", [(4096, 128, 10), (50, 4, 3), (7, 2, 100)])
def test_ranked_search(spark, documents, tmp_path, monkeypatch, segment, block, k):
    monkeypatch.setattr(ranked, "SEGMENT_DOCS", segment)
    monkeypatch.setattr(ranked, "BLOCK", block)
    docs = spark.createDataFrame(list(documents.items()), "doc_id long, text string").withColumns({"term": F.lit(1), "best": F.lit(2)})
    texts = [*documents.values()]
    queries = dict(enumerate([*texts[:12], texts[-15], None, "", "unknownword", "A1 a1, b7! the SHARED1", "Ünï 日本語"]))
    ranked.write_index(docs, path := str(tmp_path / "index"))
    asked = spark.createDataFrame([*queries.items(), (None, "a1")], "item_id long, text string")
    found = ranked.search(spark.read.parquet(path), asked, k).collect()
    assert len(found) == len({(r["item_id"], r["rank"]) for r in found})
    assert {tuple(r) for r in found} == _best(documents, queries, k)


def test_search_skips_lists_and_blocks():
    """Blocks that can't lift a document among the best are never unpacked."""
    class Counted(ranked._List):
        unpacked = 0

        def __init__(self, weight, docs, scores):
            entries = np.array(docs, "<u4") << ranked.SCORE_BITS | np.array(scores, "<u4")
            parts = [entries[i:i + 4] for i in range(0, len(entries), 4)]
            self.weight, self.entries = weight, [p.tobytes() for p in parts]
            self.last = np.array([p[-1] >> ranked.SCORE_BITS for p in parts])
            self.best = np.array([(p & ranked.SCORE).max() for p in parts], "i8") * weight
            self.bound = int(self.best.max())

        def add(self, blocks, scores):
            Counted.unpacked += len(blocks)
            super().add(blocks, scores)

    rare, common = Counted(1000, [3, 40, 77], [900, 800, 10]), Counted(1, range(100), [500] * 100)
    numbers, scores = ranked._best([common, rare], 100, 2)
    assert (numbers.tolist(), scores.tolist()) == ([3, 40], [900_500, 800_500])
    assert Counted.unpacked == 1 + 2  # the rare list, and the two blocks that hold its best documents


def test_search_in_no_documents(spark, tmp_path):
    ranked.write_index(spark.createDataFrame([(1, None), (2, "...")], "doc_id long, text string"), path := str(tmp_path / "index"))
    asked = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked.search(spark.read.schema(ranked.INDEX).parquet(path), asked, 5).count() == 0


def _chat(rng, toxic):
    """Made-up sentences; in toxic texts one has an insult, which may be a new ending of a known stem."""
    text = [" ".join(f"{rng.choice('bcdfg')}{rng.choice('aeiou')}{rng.choice('lmnrst')}{rng.choice('aeiou')}" for _ in range(8)) for _ in range(6)]
    at = rng.randrange(6)
    if toxic:
        text[at] += " " + rng.choice(["Rotzig", "blödkram" + rng.choice("abcdefghij") + rng.choice("xyz")])
    return ". ".join(text), at


def test_toxic_sentences_are_found_from_labels_of_texts(spark):
    rng = random.Random(7)
    rows = [(i, *_chat(rng, i % 5 == 0), int(i % 5 == 0)) for i in range(900)]
    odd = [(9000, None, 0, None), (9001, "", 0, 0), (9002, "... !", 0, 0), (9003, " " * 100_000, 0, 1), (9004, "x" * 100_000, 0, None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, at int, toxic int")
    model = toxicity.learn(docs.drop("toxic"), docs.where("doc_id < 600 or doc_id >= 9000").select("doc_id", "toxic"))
    found = {r["doc_id"]: r["found"] for r in docs.select("doc_id", toxicity.score(F.col("text"), model, 0.3).alias("found")).collect()}
    tested = [r for r in rows if r[0] >= 600]
    assert all((found[i]["score"] >= 0.3) == bool(toxic) for i, _, _, toxic in tested)
    for i, text, at, toxic in tested:
        hits = [text[s["start"]:s["end"]].strip() for s in found[i]["sentences"]]
        assert hits == ([text.split(". ")[at]] if toxic else [])
    assert all(found[i]["score"] == 0 and not found[i]["sentences"] for i in (9000, 9001, 9002, 9003)) and found[9004]["score"] < 0.3


def test_toxicity_without_labels_of_both_kinds(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    for labels in ([], [(1, 0)], [(7, 1)], [(1, None)]):
        model = toxicity.learn(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert [r[0] for r in docs.select(toxicity.score(F.col("text"), model, 0.5).score).collect()] == [0, 0]

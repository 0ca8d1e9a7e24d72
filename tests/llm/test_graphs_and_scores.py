"""Urls, shards, vectors and scores against brute force over rows made up for these tests."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from placerank.llm import jobs, mixing, sharding, urls, vectors
from tests.llm import expected


def test_urls(spark, tmp_path):
    cases = {
        "http://a.com/x": ("a.com", "/x", "com/", "allow"),
        "http://Example.COM/en/1?q=/es/": ("example.com", "/en/1", "example.com/en/", "block"),
        "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "https://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://x.net/es/1#top": ("x.net", "/es/1", "net/es/", "block"),
        "http://x.net/de/": ("x.net", "/de/", None, "block"),
        "http://friend.org/": ("friend.org", "/", None, "allow"),
        "http://shady.org/": ("shady.org", "/", None, "block"),
        "http://alone.org?u=http://x.net/es/": ("alone.org", "", None, "allow"),
        "a.com/x": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    html = {"http://a.com/x": "<a href='http://friend.org/'>", "http://shady.org/": '<A HREF="//x.net/es/1"><img src=/local>'}
    pages = pd.DataFrame([(i, u, html.get(u)) for i, u in enumerate([*cases, *cases])], columns=["page_id", "url", "html"])
    pages.assign(host="clash", rule=1).to_parquet(tmp_path / "pages.parquet")
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in jobs.judged_pages(spark, str(tmp_path)).collect()}
    assert found == dict(enumerate([*cases.values(), *cases.values()]))
    spark.read.parquet(str(tmp_path / "pages.parquet")).limit(0).write.parquet(str(tmp_path / "none" / "pages.parquet"))
    assert jobs.judged_pages(spark, str(tmp_path / "none")).count() == 0


def test_trust_flows_along_links(spark):
    links = spark.createDataFrame([("a", "b", 3), ("a", "c", 1), ("b", "a", 1)], "source string, target string, n long")
    seeds = spark.createDataFrame([("trust", "a", 1.0)], "kind string, host string, mass double")
    found = {r["host"]: r["mass"] for r in urls.propagate(links, seeds, 2, 0.5).collect()}
    assert found == pytest.approx({"a": 0.5 + 0.5 * 0.75 * 0.5, "b": 0.5 * 0.5 * 0.75, "c": 0.5 * 0.5 * 0.25})


def test_trust_reaches_the_end_of_a_long_chain(spark):
    links = spark.createDataFrame([(f"h{i}", f"h{i + 1}", 1) for i in range(14)], "source string, target string, n long")
    seeds = spark.createDataFrame([("trust", "h0", 1.0)], "kind string, host string, mass double")
    found = {r["host"]: r["mass"] for r in urls.propagate(links, seeds, None, 0.5).collect()}
    assert found == pytest.approx({f"h{i}": 0.5 ** (i + 1) for i in range(15)})


def test_shards(spark, tables, documents):
    rows = jobs.document_shards(spark, tables).collect()
    slots, copies = defaultdict(list), defaultdict(Counter)
    for r in rows:
        text = (documents[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"], r["law"], r["grown_shard"]) == (len(text) + 1, zlib.crc32(text), "rows", None)
        slots[r["shard"]].append(r["slot"])
        copies[text][r["shard"]] += 1
    assert sorted(r["doc_id"] for r in rows) == sorted(documents) and set(slots) == set(range(8))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(len(c) == 1 for c in copies.values())


def test_a_group_larger_than_a_shard(spark):
    df = spark.range(1000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 600, "same").otherwise(F.col("id").cast("string")).alias("text"))
    found = sharding.assign_shards(df, 4).groupBy("shard").agg(F.count("*"), F.max("slot"), F.countDistinct("slot")).collect()
    assert sorted(map(tuple, found)) == [(s, 250, 249, 250) for s in range(4)]


def test_near_vectors(spark, tmp_path):
    rng = np.random.default_rng(3)
    rows = list(rng.standard_normal((300, 16)))
    for spread in (0.02, 0.08, 0.12):
        rows += list(rng.standard_normal(16) + spread * rng.standard_normal((320, 16)))
    rows += [rows[0]] * 5 + [rows[1] * 1e200, rows[1] * 1e-200]
    rows = [r.tolist() for r in rows] + [None, [], [0.0] * 16, [None] + [1.0] * 15, [math.nan] * 16, [math.inf] * 16, [1.0, 2.0]]
    table = spark.createDataFrame([(i * 2, r, 1, 1) for i, r in enumerate(rows)], "vec_id long, embedding array<double>, unit int, n int")
    table.write.parquet(str(tmp_path / "embeddings.parquet"))
    units = {}
    for i, r in enumerate(rows):
        v = np.array(r, "f8") if r and len(r) == 16 and None not in r else np.zeros(16)
        v = v / np.abs(v).max() if np.isfinite(v).all() and v.any() else np.zeros(16)
        units[i * 2] = v / (np.linalg.norm(v) or 1)
    near = np.stack(list(units.values())) @ np.stack(list(units.values())).T >= 0.95
    roots = expected.groups(units, lambda a, b: near[a // 2, b // 2])
    found = {r["vec_id"]: tuple(r)[1:] for r in jobs.near_duplicate_vectors(spark, str(tmp_path)).collect()}
    want = {i: (int(near[i // 2].sum() - near[i // 2, i // 2]), roots[i], roots[i] == i) for i in units}
    assert found == want
    assert vectors.near_vectors(table.limit(0), 0.95).count() == 0


def test_a_common_text_does_not_split_other_groups(spark):
    """A text on a third of all rows takes three of eight shards; small groups stay whole."""
    text = F.when(F.col("id") % 3 == 0, "same").otherwise(F.concat(F.lit("text "), (F.col("id") % 4001).cast("string")))
    df = spark.range(24_000).select(F.col("id").alias("doc_id"), text.alias("text"))
    found = sharding.assign_shards(df, 8).join(df, "doc_id").groupBy("text").agg(F.countDistinct("shard").alias("n")).collect()
    split = {r["text"]: r["n"] for r in found if r["n"] > 1}
    assert split.pop("same") == 3 and len(split) <= 7


def region_with_pairs(rng, n, pairs):
    """Vectors of one region, not near each other, and as many others near the first ones."""
    rows = rng.standard_normal(32) * 0.8 + rng.standard_normal((n, 32))
    return np.concatenate([rows, rows[:pairs] + 0.36 * rng.standard_normal((pairs, 32))])


def test_descent_finds_pairs_in_a_crowded_region(spark):
    """Lists that start from random neighbours end with the nearest ones."""
    rows = region_with_pairs(np.random.default_rng(6), 3000, 200)
    units = rows / np.linalg.norm(rows, axis=1)[:, None]
    table = spark.createDataFrame([(i, bytearray(u.tobytes())) for i, u in enumerate(units)], "vec_id long, unit binary")
    first = [(i, int(j), float(units[i] @ units[j])) for i in range(len(units)) for j in np.random.default_rng(i).integers(0, len(units), 8) if i != j]
    start = spark.createDataFrame(first, "a long, b long, cosine double")
    graph = vectors.descend(start.limit(0), start, table)
    found = {(r["a"], r["b"]) for r in graph.collect()}
    assert sum((i, 3000 + i) in found for i in range(200)) >= 190


def test_a_large_group_does_not_hide_lost_pairs(spark):
    rng = np.random.default_rng(8)
    ends = rng.standard_normal((51, 32))
    rows = np.concatenate([ends[:50], ends[:50] + 0.01 * rng.standard_normal((50, 32)), ends[50] + 0.01 * rng.standard_normal((600, 32))])
    units = rows / np.linalg.norm(rows, axis=1)[:, None]
    table = spark.createDataFrame([(i, bytearray(u.tobytes())) for i, u in enumerate(units)], "vec_id long, unit binary")
    known = [(i, i % 50) for i in range(100) if i % 50 < 28] + [(i, 100) for i in range(100, 700)]
    missed, whole = vectors.audit(table, spark.createDataFrame(known, "node long, component long"), 0.95, 0)
    # 28 pairs and the large group are whole; both ends of 22 pairs are alone.
    assert whole == pytest.approx(29 / 73)
    assert {tuple(sorted(r)) for r in missed.collect()} == {(i, i + 50) for i in range(28, 50)}


def test_scores(spark, tables, documents):
    held_out = {i: zlib.crc32(str(i).encode()) % 10 == 0 for i in documents}
    tokens = {i: [*(w.encode().lower() for w in expected.WORD.findall(t or "")), b""] for i, t in documents.items()}
    counts = Counter(t for i, own in tokens.items() if not held_out[i] for t in own)
    total = sum(counts.values())
    rows = {r["doc_id"]: r for r in jobs.document_scores(spark, tables).collect()}
    assert rows.keys() == documents.keys()
    for i, own in tokens.items():
        r = rows[i]
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (
            held_out[i], len(own), sum(t in counts for t in own), total)
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in own)
        assert r["base_score"] == pytest.approx(base) and -math.inf < r["score"] < 0
    # A model that knows nothing pays eight bits a byte.
    unseen = [i for i in documents if held_out[i] and len(tokens[i]) > 20]
    size = sum(len(t) + 1 for i in unseen for t in tokens[i])
    assert -sum(rows[i]["score"] for i in unseen) / math.log10(2) < 5 * size


def test_bits_form_a_distribution():
    """Probabilities of all next bytes add up to one."""
    rng = np.random.default_rng(2)
    words = [bytes([98, b]) for b in range(256)]
    counts = mixing.followers(words, rng.integers(0, 9, 256))
    mixer = mixing.Mixer(mixing.Mixer.lessons(words[97:123], np.full(26, 2), mixing.followers(words[97:123], np.full(26, 2))))
    [(_, _, node, seen)] = mixing.bit_counts(words, counts)
    p = mixer.mix(seen, node).reshape(256, 3, 8)[:, 1]
    bits = np.arange(256)[:, None] >> np.arange(7, -1, -1) & 1
    assert np.where(bits, p, 1 - p).prod(axis=1).sum() == pytest.approx(1)


def test_contexts_do_not_share_counts():
    """Every bit's counts are those of its own context, however many contexts there are."""
    rng = np.random.default_rng(4)
    words = sorted({bytes(rng.integers(97, 123, 9).astype("u1")) for _ in range(40_000)})
    [(_, bits, _, seen)] = mixing.bit_counts(words, mixing.followers(words, np.ones(len(words), "i8")))
    prefixes = Counter(w[:i] for w in words for i in range(10))
    whole = seen[:, :, -1].reshape(len(words), 10, 8, 2)
    assert all(whole[i, j, 0].sum() == prefixes[w[:j]] for i, w in enumerate(words) for j in range(10))
    assert (seen[np.arange(len(bits)), bits] >= 1).all()


def test_long_words_are_read_in_pieces():
    words = [b"ab" * 50, b"abc", b"", b"b"]
    counts = mixing.followers(words, np.arange(1, 5))
    [whole] = mixing.bit_counts(words, counts)
    for parts in zip(*mixing.bit_counts(words, counts, 7), strict=True):
        assert len(parts) == 16 and any(np.array_equal(np.concatenate(parts), part) for part in whole)


def test_common_words_are_the_most_frequent(spark, monkeypatch):
    rows = [(b"the", 900, -1.0), (b"of", 500, -1.5), (b"a" * 33, 400, -9.0), (b"pho", 3, -4.0), (b"tea", 3, -4.0), (b"unseen", 0, -8.0)]
    costs = spark.createDataFrame(rows, "word binary, n long, cost double")
    for most, found in ((1, {b"the"}), (3, {b"the", b"of"}), (9, {b"the", b"of", b"pho", b"tea"})):
        monkeypatch.setattr(mixing, "COMMON_WORDS", most)
        assert {bytes(r["word"]) for r in mixing.common_words(costs).collect()} == found


def test_scores_of_a_table_without_rows(spark, empty_tables):
    assert jobs.document_scores(spark, empty_tables).count() == 0
    assert jobs.document_shards(spark, empty_tables).count() == 0


def test_full_lists_lose_no_links_to_other_groups(spark):
    # Two made-up groups, all near each other, whose vectors' lists only have room for their own group.
    rng = np.random.default_rng(6)
    angles = np.concatenate([rng.normal(0, .005, 12), rng.normal(.25, .005, 12), [2.0]])
    units = np.stack([np.cos(angles), np.sin(angles)], axis=1)
    rows = spark.createDataFrame([(i, bytearray(u.tobytes())) for i, u in enumerate(units)], "vec_id long, unit binary")
    cosines = units @ units.T - 3 * np.eye(len(units))
    lists = [(a, int(b), float(cosines[a, b])) for a in range(24) for b in np.argsort(-cosines[a])[:vectors.NEIGHBOURS]]
    groups = spark.createDataFrame([(i, i // 12 * 12) for i in range(24)], "node long, component long")
    graph = spark.createDataFrame(lists, "a long, b long, cosine double")
    found = {tuple(r) for r in vectors.links_of_full_lists(graph, rows, groups, 0.95).collect()}
    assert found == {(a, b) for a in range(24) for b in range(24) if a // 12 != b // 12 and cosines[a, b] >= 0.95}
    assert found

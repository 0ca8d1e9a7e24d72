"""The document jobs against brute force over made-up texts."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from placerank.llm import bpe, jobs, packing, quality, simhash, substrings, token_counts
from placerank.llm.components import components
from placerank.llm.ranks import number_within
from tests.llm import expected


def by_id(df):
    rows = [tuple(r) for r in df.collect()]
    assert len({r[0] for r in rows}) == len(rows)
    return {r[0]: r[1:] for r in rows}


@pytest.fixture(scope="module")
def ids(documents):
    return expected.tokens(documents)


def test_token_counts(spark, tables, documents, ids):
    want = {i: (len((documents[i] or "").encode()), len(x), len(x) > 1024) for i, x in ids.items()}
    assert by_id(jobs.document_tokens(spark, tables)) == want


def test_token_counts_of_chunked_texts(spark, tables, ids):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    found = by_id(token_counts.count_tokens(docs, bpe.default_tokenizer(), 10, chunk_chars=7))
    assert {i: r[1] for i, r in found.items()} == {i: len(x) for i, x in ids.items()}


def test_counting_keeps_few_states(monkeypatch):
    monkeypatch.setattr(token_counts, "TABLE_STATES", 50, raising=False)
    path, letters = bpe.default_tokenizer(), random.Random(5)
    counter, table = token_counts.Counter(path), bpe.WordTable(path)
    for _ in range(500):  # words made up for the test
        word = "".join(letters.choices("aeinorst\u00e9-", k=12))
        assert counter[word] == len(table[word]) // 4
        assert len(counter.transducer.states) <= 50 + 30  # a word's own states come on top


def test_encoding_and_decoding(spark, tables, documents, ids):
    texts = expected.decoded(ids)
    want = {i: (len(x), expected.sha(",".join(map(str, x))), expected.sha(texts[i])) for i, x in ids.items()}
    assert by_id(jobs.encoded_documents(spark, tables)) == want
    assert texts == {i: t or "" for i, t in documents.items()}


def test_decoding_odd_ids():
    found = [bpe.decode(ids, bpe.default_tokenizer()) for ids in ([], [50256, 64, 99999999], [178])]
    assert found == ["", "<|endoftext|>a", "\ufffd"]


def test_very_long_blank_runs():
    table = bpe.WordTable(bpe.default_tokenizer())
    runs = [" " * 2_000_000, "\n" * 2_000_000, "\n \t\u3000" * 9000]
    texts = dict(enumerate(t for run in runs for t in (run, f"a{run}b", f"{run}<|endoftext|>{run}\n", f"a {run}7 {run}")))
    assert {i: np.frombuffer(table.encode(t), "<u4").tolist() for i, t in texts.items()} == expected.tokens(texts)


@pytest.mark.parametrize("window, first_level", [(20, None), (20, 5), (7, 2), (2, None)])
def test_repeated_windows(spark, tables, documents, window, first_level):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    found = substrings.remove_repeats(docs, window, first_level)
    assert found.columns == [*docs.columns, "repeats"]
    assert by_id(found.select("doc_id", "repeats.*")) == expected.unrepeated(documents, window)


def test_windows_that_share_a_hash_stay(spark, documents, monkeypatch):
    grams, check = substrings._grams, substrings._CHECK_KEY

    def colliding(tokens, size, key=None):
        return grams(tokens, size, check) * np.uint64(key == check)

    colliding.__module__ = substrings.__name__  # goes to the workers with the module that it stands in for
    monkeypatch.setattr(substrings, "_grams", colliding)
    docs = spark.createDataFrame(list(documents.items()), "doc_id long, text string")
    assert by_id(substrings.remove_repeats(docs, 8).select("doc_id", "repeats.*")) == expected.unrepeated(documents, 8)


def test_unrepeated_texts(spark, tables, documents):
    want = {i: (n, gone, expected.sha(kept)) for i, (n, gone, kept) in expected.unrepeated(documents, 20).items()}
    assert by_id(jobs.unrepeated_texts(spark, tables)) == want


def test_quality_counts_and_verdict(spark, tables, documents):
    found = by_id(jobs.document_quality(spark, tables))
    for i, text in documents.items():
        n_words, chars, symbols, dup_lines, repeated = expected.counts(text)
        failed = n_words < 50 or 100 * repeated > 50 * n_words
        assert found[i][:6] == (n_words, chars, symbols, dup_lines, repeated, failed)
        assert found[i][6] == (not any(rule(quality.Text(text)) for rule in quality.RULES.values()))
        assert not (failed and found[i][6])
    assert len({r[6] for r in found.values()}) == 2


def test_rules_that_reject_more_per_second_run_first(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    rules = {"never": lambda t: False, "costly": lambda t: sum(range(100_000)) > 0, "cheap": lambda t: True}
    assert quality.order_rules(docs, rules) == ["cheap", "costly", "never"]


def test_near_duplicates(spark, tables, documents):
    prints = {i: expected.fingerprint(t) for i, t in documents.items()}
    roots = expected.groups(documents, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    want = {i: (f"{prints[i]:016x}", roots[i]) for i in documents}
    assert by_id(jobs.near_duplicate_documents(spark, tables)) == want
    assert max(Counter(roots.values()).values()) > 9


@pytest.mark.parametrize("max_bits", [2, 4, 6])
def test_fingerprints_at_all_distances(spark, max_bits):
    rng = random.Random(max_bits)
    values = set()
    for _ in range(12):
        value = rng.getrandbits(64)
        for _ in range(12):  # a chain of steps near the limit
            values.add(value - (value >> 63 << 64))
            for bit in rng.sample(range(64), rng.choice([1, max_bits - 1, max_bits, max_bits, max_bits + 1])):
                value ^= 1 << bit
    links = simhash.link_fingerprints(spark.createDataFrame([(v,) for v in values], "print long"), max_bits)
    roots = expected.groups(values, lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= max_bits)
    found = {n: c for n, (c,) in by_id(components(links)).items()}
    assert {n: found.get(n, n) for n in values} == roots


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(5, i) for i in range(200, 260)] + [(7, 7), (260, 5), (5, 260)]
    found = {n: c for n, (c,) in by_id(components(spark.createDataFrame(links, "a long, b long"))).items()}
    assert found == {i: 100 for i in range(100, 141)} | {i: 5 for i in [5, *range(200, 261)]}


def test_packing(spark, tables, ids):
    capacity = 1024
    ids = {i: [*x, 2] for i, x in ids.items()}
    sequences, pieces = defaultdict(list), defaultdict(list)
    for doc, piece, start, length, crc, sequence, offset in jobs.packed_documents(spark, tables).collect():
        part = ids[doc][start:start + length]
        assert len(part) == length and crc == zlib.crc32(np.array(part, "<u4").tobytes())
        sequences[sequence].append((offset, length))
        pieces[doc].append((piece, start, length))
    for doc, x in ids.items():
        own = sorted(pieces[doc])
        assert [p[0] for p in own] == list(range(-(-len(x) // capacity)))
        assert [p[1] for p in own] == [0, *np.cumsum([p[2] for p in own])[:-1]] and all(p[2] == capacity for p in own[1:])
    for slots in sequences.values():
        slots.sort()
        assert [s[0] for s in slots] == [0, *np.cumsum([s[1] for s in slots])[:-1]] and sum(s[1] for s in slots) <= capacity
    no_two_together = sum(2 * length > capacity for slots in sequences.values() for _, length in slots)
    assert len(sequences) == max(no_two_together, -(-sum(map(len, ids.values())) // capacity))


def test_best_fit_uses_few_sequences():
    rng = random.Random(1)
    counts = Counter(min(100, int(rng.expovariate(0.03)) + 1) for _ in range(20_000))
    runs = packing.best_fit(counts, 100)
    ranks = defaultdict(list)
    for length, rank, *_ in runs:
        ranks[length].append(rank)
    assert all(r[0] == 0 and r == sorted(r) for r in ranks.values())
    used = max(first + after - rank for length, own in ranks.items()
               for (_, rank, first, _), after in zip([r for r in runs if r[0] == length], [*own[1:], counts[length]]))
    assert used <= 1.01 * sum(n * c for n, c in counts.items()) / 100 + 1
    assert packing.best_fit({}, 100) == []


def test_numbers_within_groups_have_no_gaps(spark):
    df = spark.range(5000).select("id", (F.col("id") % 7 % 3).alias("k"))
    found = defaultdict(list)
    for _, k, n in number_within(df, ["k"], ["id"], "n", parts=16).collect():
        found[k].append(n)
    assert all(sorted(v) == list(range(len(v))) for v in found.values())


@pytest.mark.parametrize("job", [jobs.document_tokens, jobs.encoded_documents, jobs.unrepeated_texts, jobs.document_quality,
                                 jobs.near_duplicate_documents, jobs.packed_documents])
def test_a_table_without_rows(spark, empty_tables, job):
    assert job(spark, empty_tables).count() == 0

"""Ranked search over all documents by an index of scored lists that is mostly skipped.

The index is cut into segments of a few thousand documents. In each, a term has a list of the documents that hold it,
packed in blocks, and every block tells the highest score in it. A segment answers a query from its terms of the highest
bounds. As soon as the other terms together can't lift a new document among the best, their lists only add to
documents already found, and a block is left packed unless its maximum could still lift one of them. The
best of all segments are then merged.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placerank.llm.workers import pandas_udf, ship

# A segment ends at this many documents or bytes of text.
SEGMENT_DOCS, SEGMENT_BYTES = 1 << 12, 1 << 23
# Documents in a block of a list.
BLOCK = 128
# Queries that one task answers at once.
QUERIES = 1024
# A list entry is a document's number in its segment, then its score for the term in the lowest bits (below 10^6).
SCORE_BITS = 20
SCORE = (1 << SCORE_BITS) - 1
INDEX = "segment long, term binary, block int, n int, best int, last int, entries binary"

# Lower-cases ASCII letters and turns all other ASCII characters but digits into blanks.
_LETTERS = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))


def terms(text: str | None) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, in UTF-8, with only A-Z lower-cased; null has none."""
    return text.encode().translate(_LETTERS).split() if text else []


def _segment(name: int, docs: list[tuple[int, int, Counter]], rows: int, total: int) -> pa.RecordBatch:
    """The index rows of ``docs`` (doc_id, number of terms, occurrences by term). An empty term holds the doc_ids."""
    docs.sort(key=lambda d: d[0])
    lists = defaultdict(list)
    for number, (_, n, found) in enumerate(docs):
        length = 10 + 90 * n * rows // total
        for term, times in found.items():
            lists[term].append(number << SCORE_BITS | 10**9 * times // (1000 * times + 8 * length))
    sizes = np.fromiter(map(len, lists.values()), "i8", len(lists))
    entries = np.fromiter(chain.from_iterable(lists.values()), "<u4", sizes.sum())
    blocks = -(-sizes // BLOCK)
    owner = np.repeat(np.arange(len(lists)), blocks)
    block = np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    starts = (np.cumsum(sizes) - sizes)[owner] + block * BLOCK
    ends = np.append(starts[1:], len(entries))
    ids = np.array([d[0] for d in docs], "<i8")
    offsets = np.concatenate(([0], 4 * np.append(starts, len(entries)) + ids.nbytes)).astype("<i4")
    packed = pa.Array.from_buffers(pa.binary(), len(owner) + 1, [None, pa.py_buffer(offsets), pa.py_buffer(ids.tobytes() + entries.tobytes())])
    columns = [np.full(len(owner) + 1, name), pa.array([b"", *lists], pa.binary()).take(pa.array(np.append(0, owner + 1)))]
    columns += [np.append(first, rest).astype("i4") for first, rest in (
        (0, block), (len(docs), ends - starts), (0, np.maximum.reduceat(entries & SCORE, starts)), (0, entries[ends - 1] >> SCORE_BITS))]
    return pa.RecordBatch.from_arrays([*map(pa.array, columns[:1]), columns[1], *map(pa.array, columns[2:]), packed],
                                      names=["segment", "term", "block", "n", "best", "last", "entries"])


def write_index(docs: DataFrame, path: str) -> None:
    """Write the index of ``docs`` (doc_id, text) as a Parquet folder.

    Documents without a term (null texts too) can't be found and don't count. Repeated rows are separate documents;
    other columns are ignored. Scores weigh a document's length against the mean, so new documents need a new index.
    """
    ship(docs.sparkSession)

    @pandas_udf("long")
    def length(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: len(terms(t)), na_action=None).astype("int64")

    rows, total = docs.select(length("text").alias("n")).agg(F.count_if(F.col("n") > 0), F.sum("n")).first()

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, name = [], 0, TaskContext.get().partitionId() << 32
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), map(pa.StringScalar.as_py, batch["text"])):
                if found := terms(text):
                    held.append((doc_id, len(found), Counter(found)))
                    size += len(text)
                if len(held) == SEGMENT_DOCS or size >= SEGMENT_BYTES:
                    yield _segment(name, held, rows, total)
                    held, size, name = [], 0, name + 1
        if held:
            yield _segment(name, held, rows, total)

    docs.select("doc_id", "text").where("doc_id is not null").mapInArrow(segments, INDEX).write.parquet(path)


class _List:
    """A term's blocks in one segment."""

    def __init__(self, blocks: pd.DataFrame):
        self.weight, self.entries = int(blocks["weight"].iloc[0]), blocks["entries"].tolist()
        self.last, self.best = blocks["last"].to_numpy(), blocks["best"].to_numpy("i8") * self.weight
        self.bound = int(self.best.max())

    def add(self, blocks, scores: np.ndarray) -> None:
        """Unpack ``blocks`` and add what they give to the documents in them."""
        for block in blocks:
            entries = np.frombuffer(self.entries[block], "<u4")
            scores[entries >> SCORE_BITS] += (entries & SCORE).astype("i8") * self.weight


def _best(lists: list[_List], n_docs: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers and scores of the ``k`` best documents of a segment, equal ones by number."""
    lists = sorted(lists, key=lambda x: -x.bound)
    rest = np.cumsum([0, *(x.bound for x in reversed(lists))])[::-1]  # what the lists from each on can give
    scores, least = np.zeros(n_docs, "i8"), 0
    for i, own in enumerate(lists):
        if rest[i] >= least:  # a document not met before could still be among the best
            own.add(range(len(own.entries)), scores)
        else:
            met = np.flatnonzero((scores > 0) & (scores + rest[i] >= least))
            block = np.searchsorted(own.last, met)
            met, block = met[block < len(own.last)], block[block < len(own.last)]
            own.add(np.unique(block[scores[met] + own.best[block] + rest[i + 1] >= least]), scores)
        if n_docs > k:
            least = max(least, int(np.partition(scores, n_docs - k)[n_docs - k]))
    best = np.argsort(-scores, kind="stable")[:k]
    best = best[scores[best] > 0]
    return best, scores[best]


def search(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best documents of ``index`` for each of ``queries`` (item_id, text).

    Each term of a query counts once; queries of the same ``item_id`` are one. Those without an id or a known term
    find nothing. Equal scores rank by ``doc_id``; documents that score 0 are left out.
    """
    ship(queries.sparkSession)

    @pandas_udf("array<binary>")
    def distinct_terms(texts: pd.Series) -> pd.Series:
        return pd.Series([sorted(set(terms(t))) for t in texts], dtype=object)

    rows = index.where(F.col("term") == F.lit(b"")).agg(F.sum("n")).first()[0] or 0
    asked = queries.where("item_id is not null").select("item_id", F.explode(distinct_terms("text")).alias("term")).distinct()
    holders = index.join(asked.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.sum("n").alias("df"))
    parts = F.lit(queries.count() // QUERIES + 1)
    wanted = (asked.join(holders, "term").withColumn("part", F.pmod(F.xxhash64("item_id"), parts).cast("int"))
              .groupBy("part", "term").agg(F.collect_list("item_id").alias("items"),
                                           F.floor(1000 * F.log((2 * F.lit(rows) + 2) / (2 * F.first("df") + 1))).alias("weight")))
    ids = wanted.select("part").distinct().select(  # the rows with the doc_ids go to every part
        "part", F.lit(b"").alias("term"), F.array().cast("array<long>").alias("items"), F.lit(0).cast("long").alias("weight"))

    def answer(blocks: pd.DataFrame) -> pd.DataFrame:
        named = blocks["term"].map(len) == 0
        docs, found, by_item = np.frombuffer(blocks.loc[named, "entries"].iloc[0], "<i8"), [], defaultdict(list)
        for _, own in blocks[~named].sort_values("block").groupby("term"):
            scored = _List(own)
            for item in own["items"].iloc[0]:
                by_item[item].append(scored)
        for item, lists in by_item.items():
            best, scores = _best(lists, len(docs), k)
            found.append(pd.DataFrame({"item_id": item, "doc_id": docs[best], "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"item_id": [], "doc_id": [], "score": []})

    found = (index.join(wanted.unionByName(ids), "term").groupBy("segment", "part")
             .applyInPandas(answer, "item_id long, doc_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")

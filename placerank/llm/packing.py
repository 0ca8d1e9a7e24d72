"""Packing documents into training sequences of a fixed length by best fit.

The plan is made on counts of lengths: a histogram has at most as many rows as a sequence has
tokens, whatever the corpus. Longest first, all pieces of one length go to the fullest sequences that
still have room. The plan says, for runs of pieces of one length, which sequences and which
place they take; a piece finds its slot by its number within its length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placerank.llm.bpe import word_table
from placerank.llm.ranks import number_within
from placerank.llm.workers import pandas_udf
from placerank.session import new_run_dir

PIECES = "array<struct<piece:int, start:long, length:long, ids_crc32:long>>"


def cut_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): documents as token pieces of at most ``capacity``.

    A document is its ids and ``end_id``; null counts as empty. Only longer ones are cut, so that all
    pieces but the first are full. ``start`` counts the document's ids before the piece,
    ``ids_crc32`` is over the piece's ids as little-endian unsigned 32-bit numbers.
    """
    end = np.uint32(end_id).tobytes()

    @pandas_udf(PIECES)
    def pieces(texts: pd.Series) -> pd.Series:
        table, out = word_table(tokenizer), []
        for text in texts:
            ids = table.encode(text) + end
            total = len(ids) // 4
            cuts = [0, *range((total - 1) % capacity + 1, total + 1, capacity)]
            out.append([{"piece": i, "start": a, "length": b - a, "ids_crc32": zlib.crc32(ids[4 * a:4 * b])}
                        for i, (a, b) in enumerate(zip(cuts, cuts[1:]))])
        return pd.Series(out, dtype=object)

    return docs.select("doc_id", F.explode(pieces("text")).alias("p")).select("doc_id", "p.*")


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int]]:
    """Runs (length, rank, sequence, offset): from this rank on, pieces of the length go, one each, into
    the sequences from this one on, at this offset.
    """
    free: dict[int, list[tuple[int, int]]] = {}  # by room left: first sequence and number of sequences
    rooms: list[int] = []
    runs, opened = [], 0

    def put(room: int, first: int, n: int) -> None:
        if room not in free:
            insort(rooms, room)
        free.setdefault(room, []).append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                n = -(-left // (capacity // length))
                put(capacity, opened, n)
                opened += n
                continue
            room = rooms[at]
            first, n = free[room].pop()
            if not free[room]:
                del free[room], rooms[at]
            used = min(n, left)
            runs.append((length, rank, first, capacity - room))
            if room > length:
                put(room - length, first, used)
            if n > used:
                put(room, first + used, n - used)
            rank, left = rank + used, left - used
    return runs


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: the sequence a piece is in and its place there.

    Needs unique (``doc_id``, ``piece``) and ``length`` from 1 to ``capacity``. Sequences have no gaps
    between pieces. Pieces are written once to the shared folder, so that a lost executor
    repeats no tokenizing and numbers stay the same.
    """
    spark = pieces.sparkSession
    pieces.write.parquet(path := new_run_dir(spark, "pieces"))
    pieces = spark.read.parquet(path)
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    runs = np.array(sorted(best_fit(counts, capacity)), "i8").reshape(-1, 4)

    @pandas_udf("sequence_id long, offset long")
    def slot(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        lengths, ranks = lengths.to_numpy(), ranks.to_numpy()
        wide = np.int64(1) << 48  # more than any rank
        run = runs[np.searchsorted(runs[:, 0] * wide + runs[:, 1], lengths * wide + ranks, side="right") - 1]
        return pd.DataFrame({"sequence_id": run[:, 2] + ranks - run[:, 1], "offset": run[:, 3]})

    ranked = number_within(pieces, ["length"], ["doc_id", "piece"], "rank")
    return ranked.withColumn("slot", slot("length", "rank")).select(*pieces.columns, "slot.*")

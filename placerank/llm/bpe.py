"""Byte-level BPE: ids of whole texts through a table of distinct words, and texts back from ids.

A text is split at blanks into words whose encodings don't depend on their neighbours. Each
task keeps a table of the distinct words it has met, encodes a word only when it is new, and
puts the ids together by the words' positions. Nothing is shuffled: a table for the whole
corpus would have to meet every text again in a join that moves all texts.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from placerank.llm.workers import ship

# The published pattern by which byte-level BPE cuts a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Distinct words a task remembers (about 200 MB) before it starts its table afresh.
TABLE_WORDS = 1_000_000

# Texts that are encoded and decoded together, so that a batch of long ones stays small.
TEXTS = 256

# The pattern takes a run of blanks as one piece, but for the last before a letter; on very long runs its engine gives up.
_BLANKS = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{4096,}")
_AFTER_BLANK = re.compile(r" (?<=\s )")
_CUT = re.compile(r"(?<=\S) ")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def split_words(text: str) -> list[str]:
    """Cut before each space that follows a non-blank; the space itself is left out of the next word.

    A merge never crosses such a cut, so the words' encodings add up to that of the text.
    """
    return _CUT.split(text) if text[:1] == " " or _AFTER_BLANK.search(text) else text.split(" ")


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the vocabulary file."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = sorted({*range(256)} - {*printable})
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=4)
def load(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Pieces and special strings of a tokenizer file, with their ids.

    Only plain byte-level BPE is accepted: merge order must follow the ids, and special
    strings must be matched as they stand.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    letters, vocab = byte_letters(), spec["model"]["vocab"]
    merged = [vocab["".join(m if isinstance(m, list) else m.split(" "))] for m in spec["model"]["merges"]]
    if merged != sorted(merged) or spec["normalizer"] or spec["pre_tokenizer"]["type"] != "ByteLevel" \
            or any(t[k] for t in spec["added_tokens"] for k in ("lstrip", "rstrip", "single_word")) \
            or any(c.isspace() for s in special for c in s):
        raise ValueError(f"{path} is not a plain byte-level BPE")
    return {bytes(letters[c] for c in piece): i for piece, i in vocab.items() if piece not in special}, special


class WordTable(dict):
    """Ids, as little-endian unsigned 32-bit numbers, of each distinct word with its leading space."""

    def __init__(self, path: str):
        pieces, special = load(path)
        self.special = tuple(special)
        self.coder = tiktoken.Encoding("bpe", pat_str=PATTERN, mergeable_ranks=pieces, special_tokens=special)

    def ids(self, text: str) -> bytes:
        ids, done = array("I"), 0
        for run in _BLANKS.finditer(text):
            last = run.end() == len(text) or text.startswith(self.special, run.end())
            ids.extend(self.coder.encode(text[done:run.start()], allowed_special="all"))
            done = run.end() if last else run.end() - 1
            ids.extend(self.coder._encode_single_piece(text[run.start():done]))
        ids.extend(self.coder.encode(text[done:], allowed_special="all"))
        return ids.tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= TABLE_WORDS:
            self.clear()
        self[word] = ids = self.ids(" " + word)
        return ids

    def encode(self, text: str | None) -> bytes:
        first, *rest = split_words(text or "")
        return self.ids(first) + b"".join(map(self.__getitem__, rest))


@lru_cache(maxsize=2)
def word_table(path: str) -> WordTable:
    """The task's table; a worker that runs several tasks keeps it."""
    return WordTable(path)


@lru_cache(maxsize=4)
def _pieces_by_id(path: str) -> dict[int, bytes]:
    pieces, special = load(path)
    return {i: p for p, i in pieces.items()} | {i: s.encode() for s, i in special.items()}


def decode(ids: Iterable[int], path: str) -> str:
    """The text that ids stand for, special tokens included.

    Every id is looked up in the id-to-piece table. Ids outside the vocabulary are skipped,
    bytes that form no character become the replacement character.
    """
    pieces = _pieces_by_id(path)
    return b"".join([pieces.get(i, b"") for i in ids]).decode("utf-8", "replace")


def round_trip(docs: DataFrame, path: str) -> DataFrame:
    """(doc_id, ids, decoded): the token ids of each text of ``docs`` (doc_id, text) and the text they decode to.

    Special strings in a text are taken as special tokens. A null text has no ids and decodes to an empty one. Other
    columns are ignored.
    """
    ship(docs.sparkSession)

    def recode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_table(path)
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS):
                part = batch.slice(start, TEXTS)
                coded = [np.frombuffer(table.encode(t.as_py()), "<i4") for t in part["text"]]
                ends = np.cumsum([0, *map(len, coded)]).astype("i4")
                texts = pa.array([decode(ids.tolist(), path) for ids in coded], pa.string())
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(coded)))
                yield pa.RecordBatch.from_arrays([part["doc_id"], ids, texts], names=["doc_id", "ids", "decoded"])

    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(recode, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>, decoded string")

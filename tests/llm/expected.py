"""Results by brute force, for a dict of texts by doc_id."""

import hashlib
import re
from collections import Counter

import xxhash
from tokenizers import Tokenizer

from placerank.llm.bpe import default_tokenizer

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tokens(documents):
    coder = Tokenizer.from_file(default_tokenizer())
    return {i: coder.encode(t or "", add_special_tokens=False).ids for i, t in documents.items()}


def decoded(ids):
    coder = Tokenizer.from_file(default_tokenizer())
    return {i: coder.decode(x, skip_special_tokens=False) for i, x in ids.items()}


def unrepeated(documents, window):
    seen, out = set(), {}
    for i in sorted(documents):
        words = WORD.findall(documents[i] or "")
        gone = set()
        for start in range(len(words) - window + 1):
            gram = tuple(words[start:start + window])
            if gram in seen:
                gone.update(range(start, start + window))
            seen.add(gram)
        out[i] = (len(words), len(gone), " ".join(w for n, w in enumerate(words) if n not in gone))
    return out


def counts(text):
    words = WORD.findall(text or "")
    grams = Counter(zip(words, words[1:], words[2:]))
    covered = {j for i, g in enumerate(zip(words, words[1:], words[2:])) if grams[g] > 1 for j in (i, i + 1, i + 2)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))


def fingerprint(text, size=4):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(nodes, linked):
    """Smallest node reachable, by comparing all pairs."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    ordered = sorted(nodes)
    for i, a in enumerate(ordered):
        for b in ordered[i + 1:]:
            if linked(a, b):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {n: find(n) for n in nodes}

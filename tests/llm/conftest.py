import random

import pandas as pd
import pytest

BLANK_RUNS = [" ", " ", " ", " ", "\n", "\t", "  ", " \n ", "\r\n", "\v"]


def sentence(rng, n, vocabulary=400):
    """Made-up words with odd blanks between them."""
    return "".join(rng.choice("abcdefgh") + str(rng.randrange(vocabulary)) + rng.choice(BLANK_RUNS) for _ in range(n))


@pytest.fixture(scope="session")
def texts():
    """Texts made up for these tests: random ones, copies, near copies, shared passages and odd ones."""
    rng = random.Random(5)
    plain = [sentence(rng, rng.choice([3, 30, 80, 200])) for _ in range(120)]
    passage = " ".join(f"shared{i}" for i in range(45))
    near = plain[3].split() or ["x"]
    out = plain + [plain[1]] * 9 + [plain[2].upper()] * 2
    out += [" ".join([*near[:i], "changed", *near[i + 1:]]) for i in range(0, len(near), 4)]
    out += [f"{sentence(rng, 25)} {passage} {sentence(rng, rng.randrange(30))}" for _ in range(12)]
    out += ["again and again " * 40, "line one\nline one\n\n \nline one\nline two", "a # b | c & d * e " * 15]
    out += [None, "", " ", "\n\t ", "one", "Ünï çödé 日本語 🎉  nb sp", "x" * 5000, "it's 's  ''s don't’s",
            "<|endoftext|> a<|endoftext|>b", "\x1c\x1d w\x85v", "K KELVIN İ", "y " * 3000]
    return out


@pytest.fixture(scope="session")
def documents(texts):
    return {i * 3 + 1: text for i, text in enumerate(texts)}


@pytest.fixture(scope="session")
def tables(documents, tmp_path_factory):
    """A folder with those texts as the table documents, which has columns beyond those the jobs need."""
    folder = tmp_path_factory.mktemp("tables")
    pd.DataFrame({"doc_id": list(documents), "text": list(documents.values()), "lang": None, "source": "s", "n_chars": 0,
                  "start": 1, "count": 2, "kept": "clash", "rank": 3, "length": 4, "print": 5}).astype({"lang": "string"}).to_parquet(
        folder / "documents.parquet")
    return str(folder)


@pytest.fixture(scope="session")
def empty_tables(spark, tables, tmp_path_factory):
    """The same table without rows."""
    folder = str(tmp_path_factory.mktemp("empty"))
    spark.read.parquet(f"{tables}/documents.parquet").limit(0).write.parquet(f"{folder}/documents.parquet")
    return folder

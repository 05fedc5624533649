"""Documents that the tests make up: odd rows, copies and clashing column names."""

from __future__ import annotations

import os
import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, key int"


def words(seed: int, n: int) -> str:
    """Invented words, the same for the same seed."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefghij") for _ in range(5)) for _ in range(n))


@pytest.fixture(scope="session")
def odd_docs(spark):
    base = words(1, 120)
    texts = [base, base, base.replace(" ", "\n", 3), base + " extra", None, "", " \n\t", "one", words(2, 30_000),
             words(3, 60) + "\n" + words(4, 60), words(5, 40) + "\n" + words(4, 60), "ÉÀ Ünï 日本語 ΣΑΣ", "!!! ???"]
    rows = [(i, t, "en" if i % 2 else None, None if i == 3 else "s", None, "x", 1) for i, t in enumerate(texts)]
    rows += [rows[0], (None, words(6, 80), "en", "s", 1, None, None), (None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizers_dir() -> str:
    return os.environ["TOKENIZER_DIR"]

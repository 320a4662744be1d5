"""Rows with every oddity the corpus operators must take."""

from __future__ import annotations

import os

import pytest

# Python workers import the library too, wherever the tests are started from.
ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
os.environ["PYTHONPATH"] = os.pathsep.join([ROOT, os.environ.get("PYTHONPATH", "")])

SHARED = "This shared line stands in several of the documents"


def odd_texts() -> list[str | None]:
    """Made-up texts: null, empty, blank, repeated, tied, non-ASCII and very long ones."""
    words = [f"w{i * i % 9973}" for i in range(60_000)]
    return [
        None, "", "   \n\t\n", "one", SHARED, f"{SHARED}\n own words of document five", f"  {SHARED.upper()}\t\nÉcole äöü 漢字 🙂 text",
        f"{SHARED}\n{SHARED}\n{SHARED}", "equal text in two rows", "equal text in two rows",
        " ".join(words), "\n".join(f"line {w} of a long document" for w in words[:5000]), "a\x1cb\x85c\xa0d e f",
        "x" * 70_000, "ÉCOLE PRIMAIRE DE LA VILLE\nsecond", "école primaire de la ville\nsecond", "ÉCOLE PRIMAIRE DE LA VILLE",
        "École primaire de la ville\n\n\n",
    ]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """The odd texts with sources, and columns whose names the operators use themselves."""
    rows = [
        (i, text, None if i % 5 == 0 else f"src{i % 2}", i, "pos", True, 1.5, [i], i, i)
        for i, text in enumerate(odd_texts())
    ]
    schema = "doc_id bigint, text string, source string, version int, Line string, keep_bitmap boolean, length double, removed array<int>, _node int, _id int"
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)


@pytest.fixture(scope="session")
def table_docs(spark, sf001):
    return spark.read.parquet(f"{sf001}/documents.parquet")

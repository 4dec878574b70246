"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Doc = tuple[int | None, str | None]

# Column names that the operators use internally or in their output, plus one that needs quoting.
CLASHING_NAMES = (
    "doc",
    "version",
    "key",
    "size",
    "score",
    "spans",
    "count",
    "epoch",
    "a.b",
)

EDGE_CASE_DOCS: list[Doc] = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (9004, "word"),
    (9005, "no break spaces \x00 😀 漢字 İß"),
    (None, "a text without an id"),
    (-(2**63), "the least id"),
    (2**63 - 1, "the greatest id"),
]


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(seed: int, length: int, vocabulary: int = 5000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def apply_random_edits(words: list[str], seed: int, num_edits: int) -> list[str]:
    """Return a copy of ``words`` with random substitutions, insertions and deletions."""
    rng, words = random.Random(seed), list(words)
    for edit in range(num_edits):
        pos, (num_deleted, num_inserted) = rng.randrange(len(words)), rng.choice(
            [(1, 1), (0, 1), (1, 0)]
        )
        words[pos : pos + num_deleted] = [f"new{seed}x{edit}"] * num_inserted
    return words


def make_corpus_df(spark: SparkSession, docs: list[Doc]) -> DataFrame:
    return with_clashing_columns(
        spark.createDataFrame(docs, "doc_id long, text string")
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.coalesce(2).withColumns({name: lit("mine") for name in CLASHING_NAMES})


def collect_checking_passthrough(df: DataFrame, *replaced_columns: str) -> list[dict]:
    """Collect rows, asserting that column names are unique and passthrough columns unchanged."""
    assert len(set(df.columns)) == len(df.columns)
    rows = df.toArrow().to_pylist()
    passthrough_columns = [
        name for name in CLASHING_NAMES if name not in replaced_columns
    ]
    assert all(row[name] == "mine" for row in rows for name in passthrough_columns)
    return rows

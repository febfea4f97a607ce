"""Synthetic test documents and reference implementations of several operators."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.made_up import make_df

# Names that operators use for their own output and intermediate columns.
CONFLICTING_COLUMNS = [
    "_record",
    "size",
    "key",
    "place",
    "rank",
    "count",
    "score",
    "guess",
    "hand",
    "run",
    "tokens",
    "odd`.name",
]


def prose(seed: object, num_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def apply_random_edits(text: str, num_edits: int, seed: object) -> str:
    words = text.split()
    for index in random.Random(str(seed)).sample(range(len(words)), num_edits):
        words[index] += "x"
    return " ".join(words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*",
        *[f"'extra' AS `{name.replace('`', '``')}`" for name in CONFLICTING_COLUMNS],
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with ids starting at 0, plus ``CONFLICTING_COLUMNS`` to expose name collisions."""
    return with_conflicting_columns(
        make_df(spark, "doc_id long, text string", list(enumerate(texts)))
    )


def shingles(text: str | None) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}

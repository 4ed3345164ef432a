"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.sources.literals import create_literal_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "É é 　 日本語 😀 \x00 \x1c",
    "x" * 70_000,
    "la " * 3_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "size content digest row order copies target weight lot seed slice score guess keep kept keep_id class_id tile "
    "block bucket place variant anchor start part tokens prompt ids origin host path rule verdict links point node"
).split()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def random_text(rng: random.Random, num_words: int, vocab_size: int = 5_000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def table(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns whose names collide with the operators' internal ones."""
    df = create_literal_table(spark, rows, schema).repartition(3)
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def min_component_ids(num_nodes: int, edges: Iterable[tuple[int, int]]) -> list[int]:
    component_ids = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted([component_ids[src], component_ids[dst]])
        if low != high:
            component_ids = [low if label == high else label for label in component_ids]
    return component_ids

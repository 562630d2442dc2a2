"""Synthetic text generators and brute-force reference helpers shared across tests."""

import random
from collections.abc import Callable, Hashable, Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import table

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "row",
    "node",
    "size",
    "kept",
    "first",
    "slot",
    "scores",
    "_salt",
    "position",
    "a.b `c`",
)


def generate_words(rng: random.Random, n_words: int) -> list[str]:
    """Generate ``n_words`` random words of three to nine letters."""
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzéß", k=rng.randint(3, 9)))
        for _ in range(n_words)
    ]


def replace_random_words(
    rng: random.Random, words: Sequence[str], n_edits: int
) -> list[str]:
    """Return a copy of ``words`` with ``n_edits`` random substitutions."""
    positions = set(rng.sample(range(len(words)), n_edits))
    return [
        generate_words(rng, 1)[0] if i in positions else word
        for i, word in enumerate(words)
    ]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    return create_documents(spark, *enumerate(texts))


def create_documents(
    spark: SparkSession, *rows: tuple[int | None, str | None]
) -> DataFrame:
    return table(spark, "doc_id bigint, text string", *rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def brute_force_components(
    items: Sequence[Hashable], is_linked: Callable[[Hashable, Hashable], bool]
) -> dict:
    """Map each item to the first item in its connected component by checking all pairs."""
    labels = dict(zip(items, range(len(items)), strict=True))
    for left, right in combinations(items, 2):
        if labels[left] != labels[right] and is_linked(left, right):
            min_label, max_label = sorted((labels[left], labels[right]))
            labels = {
                item: min_label if label == max_label else label
                for item, label in labels.items()
            }
    return {item: items[label] for item, label in labels.items()}

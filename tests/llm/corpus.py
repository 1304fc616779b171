"""Helpers for building small corpora. All text in these tests is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import make_df

_SYLLABLES = ["ba", "ko", "mi", "ren", "tu", "sal", "e", "dor", "pi", "lé", "an", "wes"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "ÉCOLE École\x0bécole x \x1c",
    "\x00 日本語 🙂",
]


def words(seed: object, count: int) -> list[str]:
    """Generate ``count`` synthetic words of one to three syllables."""
    rng = random.Random(str(seed))
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def prose(seed: object, count: int) -> str:
    """Generate a string of ``count`` space-separated synthetic words."""
    return " ".join(words(seed, count))


def make_documents(texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of documents with sequential IDs starting at 0."""
    return make_df("doc_id bigint, text string", *enumerate(texts))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns."""
    return df.withColumns({name: F.lit("mine") for name in names})

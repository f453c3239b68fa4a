"""Synthetic texts and DataFrame helpers for the corpus tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

from farfield.functions.frames import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "one",
    "It's  two\u00a0 wide\u2003 spaces\n\n\tand we'll   end,,. here  ",
    "naïve cafe\u0301 ΟΔΟΣ İstanbul 漢字かな 🙂🙂 <|endoftext|> \x00\x1c\x85 ½ 12345",
    "x" * 3000,
    " ".join(f"word{i % 977}." for i in range(30_000)),
]


def words(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9)))
        for _ in range(count)
    ]


def apply_random_edits(
    rng: random.Random, original: list[str], n_edits: int
) -> list[str]:
    edited = list(original)
    for index in rng.sample(range(len(edited)), n_edits):
        edited[index] = words(rng, 1)[0]
    return edited


def make_documents_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return create_local_df(spark, enumerate(texts), "doc_id BIGINT, text STRING")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns with dotted or collision-prone names, plus ``names``, all set to the literal 'extra'."""
    return df.selectExpr(
        "*",
        *(f"'extra' AS `{name}`" for name in ("odd.name", "carried", "key", *names)),
    )


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: (row[0] is None, row[0]))

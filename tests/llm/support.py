"""Helpers for building small test corpora. All text, names and credentials in these tests are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

# Names that collide with the operators' internal columns, plus one that needs quoting.
CLASHING_NAMES = [
    "key",
    "row",
    "data",
    "size",
    "spans",
    "score",
    "text_hash",
    "origin",
    "start",
    "count",
    "odd.name",
]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Build a multi-partition DataFrame with doc_id, text, the `extra_schema` columns and `CLASHING_NAMES`."""
    docs = make_df(
        spark, rows, ", ".join(filter(None, ["doc_id long, text string", extra_schema]))
    ).repartition(3)
    return docs.withColumns({name: F.lit("extra") for name in CLASHING_NAMES})


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(make_word(rng.randrange(vocabulary)) for _ in range(num_words))


def make_word(word_id: int) -> str:
    return "".join(
        ["ba", "ke", "di", "lö", "mu", "na", "pe", "ri", "so", "tuv"][int(digit)]
        for digit in str(word_id)
    )


def tokenize(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_python_udfs(df: DataFrame) -> None:
    """Assert that no operator in the physical plan runs Python."""
    assert not re.search("Python|Pandas|InArrow", get_physical_plan(df))

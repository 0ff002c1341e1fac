"""Helpers for building and checking small document DataFrames. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.compare import get_physical_plan

LONG_TEXT = " ".join(f"word{n % 977} and so on." for n in range(30_000))
# Null and blank texts, a very long text, a duplicate row, a duplicate id and null ids.
EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\n"),
    (904, LONG_TEXT),
    (905, "The same row comes twice."),
    (905, "The same row comes twice."),
    (906, "One id with a first text"),
    (906, "and with quite another"),
    (None, "Nobody numbered this one."),
    (None, "The same row comes twice."),
    (-(2**63), "Ünïcode İ 字 🙂 \x00 <|endoftext|>"),
]
# Names that collide with the operators' own columns, plus one that needs quoting.
CONFLICTING_COLUMNS = """
row identity place rejected text_hash fingerprint length start piece ids count content member owner
salt key words position size score predicted label statistics kept verdict entry address at
findings licence replacements lang_pred a.b
""".split()


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text[, lang]) tuples and add the conflicting columns."""
    return add_conflicting_columns(
        table(spark, rows, "doc_id long, text string, lang string")
    )


def generate_text(
    rng: random.Random, num_words: int, syllables: str = "ba ko mi tu re sa no li"
) -> str:
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not [
        keyword
        for keyword in ("Python", "Pandas", "Arrow")
        if keyword in get_physical_plan(df)
    ]


def assert_rows_subset(result_df: DataFrame, input_df: DataFrame) -> None:
    assert result_df.dtypes == input_df.dtypes
    assert set(result_df.collect()) <= set(input_df.collect())

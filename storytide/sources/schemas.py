"""Declared schemas of the input tables. All timestamps are UTC, stored as ``TIMESTAMP_NTZ``."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
BINARY = BinaryType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def build_struct(*, required: Collection[str] = (), **fields: DataType) -> StructType:
    """Build a ``StructType`` from ``fields``, each nullable unless listed in ``required``."""
    return StructType(
        [
            StructField(name, data_type, name not in required)
            for name, data_type in fields.items()
        ]
    )


PLACE_FIELDS = dict(country=TEXT, city=TEXT, latitude=TEXT, longitude=TEXT)

STORY_FIELDS = dict(
    story_id=TEXT,
    story_type=TEXT,
    ga_type=TEXT,
    primary_site=TEXT,
    published_at=TIMESTAMP,
    headline=TEXT,
    summary=TEXT,
    body=TEXT,
)

FACT_FIELDS = dict(
    **PLACE_FIELDS,
    functional_area=TEXT,
    uvs=LONG,
    uvs_by_fa=LONG,
    story_id=TEXT,
    primary_site=TEXT,
    published_at=TIMESTAMP,
    headline=TEXT,
    daily_rank=LONG,
)

HIT = build_struct(
    hit_number=INT,
    hit_ms=LONG,
    hit_type=TEXT,
    custom_dimensions=ArrayType(build_struct(dim_index=INT, dim_value=TEXT)),
)

WEB_SESSIONS = build_struct(
    session_id=LONG,
    full_visitor_id=TEXT,
    visit_date=TEXT,
    visit_start=TIMESTAMP,
    exported_at=TIMESTAMP,
    geo_network=build_struct(**PLACE_FIELDS),
    hits=ArrayType(HIT),
    required=(
        "session_id",
        "full_visitor_id",
        "visit_date",
        "visit_start",
        "exported_at",
    ),
)

STORY_METADATA = build_struct(**STORY_FIELDS)

READER_AREAS = build_struct(account_id=TEXT, functional_area=TEXT)

FACT_HISTORY = build_struct(
    date_key=INT,
    **FACT_FIELDS,
    sys_run_time=TIMESTAMP,
    required=(
        "date_key",
        "functional_area",
        "uvs",
        "story_id",
        "daily_rank",
        "sys_run_time",
    ),
)

LOAD_AUDIT = build_struct(
    job_number=LONG,
    shard_id=LONG,
    min_date=TEXT,
    max_date=TEXT,
    sys_run_time=TIMESTAMP,
    entry=LONG,
    flag=INT,
    required=("job_number", "shard_id", "entry", "flag"),
)

BODY_HISTORY = build_struct(
    **STORY_FIELDS, job_number=LONG, required=("story_id", "job_number")
)

BODY_LEDGER = build_struct(
    job_number=LONG,
    shard_id=LONG,
    distinct_story_load=LONG,
    accumulated_story_load=LONG,
)

WORD_LIST = build_struct(word=TEXT)

SENTIMENT_LEXICON = build_struct(word=TEXT, score=INT)

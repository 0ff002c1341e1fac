"""Builders for input rows. All visitors, accounts and texts are synthetic test data."""

from __future__ import annotations

from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from storytide.sources import schemas, tables
from storytide.sources.scratch import create_small_df

INPUT_SCHEMAS = {
    "web_sessions": schemas.WEB_SESSIONS,
    "story_metadata": schemas.STORY_METADATA,
    "reader_areas": schemas.READER_AREAS,
    "fact_history": schemas.FACT_HISTORY,
    "load_audit": schemas.LOAD_AUDIT,
    "body_history": schemas.BODY_HISTORY,
    "body_ledger": schemas.BODY_LEDGER,
    "topic_log": tables.TOPIC_LOG.schema,
    "stop_words": schemas.WORD_LIST,
    "custom_stop_words": schemas.WORD_LIST,
    "sentiment_lexicon": schemas.SENTIMENT_LEXICON,
}

LONDON = ("United Kingdom", "London", "51.5", "-0.10")
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " padded\t",
    'a,"b"',
    '"',
    '""',
    "back\\slash\\",
    "\\N",
    "null",
    "line\nfeed",
    "carriage\rreturn",
    "both\r\nends\r",
    "#hash",
    "007",
    "\ufeffmark",
    "nul\x00\x1a",
    "\x00",
    "\x85\u2028",
    "Ünï 市場 📈",
]

_session_ids = count(1)


def make_df(spark: SparkSession, ddl: str, rows) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema such as ``a int, b string``."""
    schema = StructType.fromDDL(ddl)
    return create_small_df(
        spark, schema, [dict(zip(schema.names, row)) for row in rows]
    )


def hit(*story_ids, account=None, kind="PAGE", ms=0) -> dict:
    dimensions = [{"dim_index": 7, "dim_value": story_id} for story_id in story_ids]
    if account is not None:
        dimensions.append({"dim_index": 59, "dim_value": account})
    return {
        "hit_number": 1,
        "hit_ms": ms,
        "hit_type": kind,
        "custom_dimensions": dimensions,
    }


def session(visitor_id: str, day: str, *hits, place=LONDON, **overrides) -> dict:
    start = datetime.strptime(day, "%Y%m%d") + timedelta(
        hours=2, minutes=30, microseconds=1
    )
    return {
        "session_id": next(_session_ids),
        "full_visitor_id": visitor_id,
        "visit_date": day,
        "visit_start": start,
        "exported_at": start + timedelta(hours=1),
        "geo_network": place and dict(zip(schemas.PLACE_FIELDS, place)),
        "hits": list(hits),
        **overrides,
    }


def story(story_id: str | None, text: str | None = "bond yield", **overrides) -> dict:
    return {
        "story_id": story_id,
        "story_type": "article",
        "primary_site": "markets",
        "published_at": datetime(2024, 3, 1),
        "headline": f"About {story_id}",
        "body": text and f"<p>{text}</p>",
        **overrides,
    }


def make_fact_row(day: int, story_id: str, run_time: datetime, **overrides) -> dict:
    defaults = {"functional_area": "n/a", "uvs": 1, "daily_rank": 1}
    return {
        "date_key": day,
        "story_id": story_id,
        "sys_run_time": run_time,
        **defaults,
        **overrides,
    }


def make_audit_row(
    job_number: int, max_date, run_time, row_count=1, flag=1, shard=1
) -> dict:
    values = (job_number, shard, None, max_date, run_time, row_count, flag)
    return dict(zip(schemas.LOAD_AUDIT.names, values))


def make_ledger_row(job_number: int, added: int, total: int, shard=1) -> dict:
    return dict(zip(schemas.BODY_LEDGER.names, (job_number, shard, added, total)))


def write_tables(
    folder: Path, base: str | None = None, **rows_by_table: list[dict]
) -> str:
    """Write every input table as Parquet, appending the given rows to any from ``base``."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        table = to_arrow_schema(schema).empty_table()
        if base:
            table = pq.read_table(f"{base}/{name}.parquet")
        new_rows = pa.Table.from_pylist(rows_by_table.get(name, []), table.schema)
        pq.write_table(pa.concat_tables([table, new_rows]), folder / f"{name}.parquet")
    return str(folder)


def make_edge_case_rows() -> dict[str, list[dict]]:
    """Return input rows with nulls, ties, duplicates and unusual text, keyed by table name."""
    null_place = (None, None, None, None)
    duplicate_session = session(
        "", "20240310", hit("tie", "tie", account="R9", ms=None), hit("tie", ms=-5)
    )
    malformed_hits = [
        None,
        dict(hit(), custom_dimensions=None),
        dict(hit(), custom_dimensions=[None, {"dim_index": None, "dim_value": "tie"}]),
        dict(hit(), custom_dimensions=[{"dim_index": 59, "dim_value": None}]),
        hit("tie", kind=None),
        hit("tie", kind="page"),
        hit(None, "", " tie"),
    ]
    load_time = datetime(2024, 1, 2, 9)
    return dict(
        web_sessions=[
            *[duplicate_session] * 3,
            session("", "20240310", hit("tie", account="R10"), place=None),
            session("007", "20240310", *malformed_hits, place=null_place),
            session(
                "07",
                "20240310",
                hit("\uffff", "📈", account="R9"),
                place=(None, *LONDON[1:]),
            ),
            session("7", "20240131", hit("undated", account="unlisted")),
            session(
                "7", "20240201", hit("undated"), exported_at=datetime(2024, 2, 2, 9)
            ),
            session(
                "8",
                "20240201",
                hit("tie"),
                exported_at=datetime(2024, 2, 2, 9, 0, 0, 1),
            ),
            session("8", "20240115", hits=None),
            session("8", "20240116"),
            *[
                session(f"s{n}", "20240312", hit("tie", "tie", kind="SOCIAL"))
                for n in range(4)
            ],
            *[
                session(
                    "9",
                    "20240312",
                    hit("tie", account="R9"),
                    place=("Japan", city, "1", "2"),
                )
                for city in ("Hong Kong", "London", "New York")
            ],
        ],
        story_metadata=[
            story(None, published_at=datetime(2030, 1, 1)),
            story("tie", "zinc zinc copper", primary_site="energy", story_type="blog"),
            story("tie", "copper", primary_site="weekend"),
            story(
                "tie", "older", published_at=datetime(2024, 2, 29, 23, 59, 59, 999999)
            ),
            story(
                "tie", "older", published_at=datetime(2024, 2, 29, 23, 59, 59, 999998)
            ),
            *[story("undated", "zinc copper", published_at=None, primary_site=None)]
            * 2,
            story("undated", None, published_at=None, headline=None),
            story(
                "", "zinc&nbsp;copper &amp;lt; caf&#233; GRIM grim 𠀀𠀁 𠀀𠀁𠀂 ａａａ"
            ),
            story("📈", ""),
            story("\uffff", "the of and"),
            dict.fromkeys(schemas.STORY_FIELDS) | {"story_id": "blank"},
        ],
        reader_areas=[
            {"account_id": account, "functional_area": area}
            for account, area in [
                ("R9", "Financial Advisor"),
                ("R9", "Financial Advisor"),
                ("R9", "Finance"),
                ("R9", None),
                ("R9", "n/a"),
                ("R10", "Accounting"),
                (None, "Finance"),
            ]
        ],
        fact_history=[
            *[
                make_fact_row(20231231, "x", load_time, headline=text, country=text)
                for text in EDGE_CASE_TEXTS
            ],
            *[
                make_fact_row(
                    20240101,
                    "x",
                    load_time,
                    published_at=datetime(2024, 3, 10, 2, 30, 0, 1),
                )
            ]
            * 2,
            make_fact_row(20240101, "gone", load_time - timedelta(microseconds=1)),
        ],
        load_audit=[
            make_audit_row(-2, None, load_time, 18),
            make_audit_row(-1, "20240101", load_time, 3, flag=0),
        ],
        body_history=[
            *[story("tie", "copper", job_number=3)] * 2,
            story("tie", "copper wire", job_number=3, headline=None),
            story("withdrawn", None, job_number=-1),
        ],
        body_ledger=[make_ledger_row(0, 0, 0), make_ledger_row(0, 0, 0)],
        custom_stop_words=[{"word": word} for word in (None, "", "Zinc", "copper ")],
        sentiment_lexicon=[
            {"word": word, "score": score}
            for word, score in [
                (" Grim ", -3),
                ("grim", -3),
                ("zinc", 1),
                ("ZINC", 2),
                ("the", 5),
            ]
        ],
    )

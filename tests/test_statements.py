"""Test SQL statement execution and the SQL text functions, using synthetic malformed HTML."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql.functions import col

from storytide.functions import markup, text
from storytide.plans.text.queries import WORD_IN_CONTEXT_SQL
from storytide.sources.inputs import Inputs
from storytide.statements import run_sql
from tests import plain_python
from tests.compare import assert_same_rows, get_physical_plan, rows_of
from tests.made_up import story, write_tables

HTML_FRAGMENTS = [
    *[
        "<p>",
        "<P a='1'>",
        "</p>",
        "</div>",
        "<b>",
        "<",
        ">",
        "<!--",
        "-->",
        "<style>",
        "</style>",
    ],
    *[
        "&",
        ";",
        "&amp;",
        "&amp",
        "&lt;",
        "&eacute;",
        "&nope;",
        "&#146;",
        "&#x1F4C8;",
        "&#xD800;",
    ],
    *[
        "&#0;",
        "&#99999999999;",
        "&bsol;",
        "&apos;",
        "@a_1",
        "http://a.b",
        "7",
        "\n",
        "\t",
        "\xa0",
    ],
    *[" Bond, ", " bond ", "bonds", " up ", " ", " Café ", "'", "\\", "$1"] * 3,
]
RNG = random.Random(1)
HTML_BODIES = [
    None,
    "",
    *("<p>" + "".join(RNG.choices(HTML_FRAGMENTS, k=25)) for _ in range(600)),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    versions = [story(f"s{i}", body=body) for i, body in enumerate(HTML_BODIES)]
    return write_tables(tmp_path_factory.mktemp("stories"), story_metadata=versions * 2)


def test_sql_functions_match_column_functions(spark, folder):
    statement = """
        SELECT story_id, paragraphs(body), paragraph_text(body), clean_text(body), words(body)
        FROM story_metadata
    """
    column_functions = (
        markup.paragraphs,
        markup.paragraph_text,
        text.clean_text,
        text.words,
    )
    metadata_df = Inputs(spark, folder).metadata
    expected_df = metadata_df.select(
        "story_id", *(func(col("body")) for func in column_functions)
    )
    assert rows_of(run_sql(spark, statement, inputs=folder)) == rows_of(expected_df)


@pytest.mark.parametrize(
    "word, width", [("bond", 2), ("café", 0), ("' OR 'a' = 'a", 5)]
)
def test_word_in_context_matches_python_reference_without_python_udfs(
    spark, folder, word, width
):
    texts_sql = "SELECT story_id, headline, paragraph_text(body) FROM Current_Stories"
    expected_rows = []
    for story_id, headline, plain_text in run_sql(
        spark, texts_sql, inputs=folder
    ).collect():
        tokens = plain_python.clean(plain_text or "").split()
        for i in (i for i, token in enumerate(tokens) if token == word):
            context = map(
                " ".join, (tokens[max(i - width, 0) : i], tokens[i + 1 : i + 1 + width])
            )
            expected_rows.append(
                (story_id, i + 1, headline, *context, tokens.count(word))
            )
    actual_df = run_sql(
        spark, WORD_IN_CONTEXT_SQL, {"word": word, "width": width}, folder
    )
    assert_same_rows(actual_df.collect(), expected_rows)
    assert bool(expected_rows) == word.isalpha()
    assert not [
        operator
        for operator in ("Python", "Pandas", "InArrow", "Join")
        if operator in get_physical_plan(actual_df)
    ]
    assert re.search(r"\*\(\d+\) Generate", get_physical_plan(actual_df))


def test_run_sql_inherits_caller_config_without_modifying_caller_catalog(spark, folder):
    caller_session = spark.newSession()
    caller_session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    caller_session.range(3).createTempView("story_metadata")
    statement = "SELECT current_timezone(), count(*) FROM story_metadata"
    assert rows_of(run_sql(caller_session, statement, inputs=folder)) == [
        ("Asia/Tokyo", 1204)
    ]
    assert caller_session.table("story_metadata").count() == 3
    assert not caller_session.catalog.functionExists("clean_text")

"""Text processing functions defined as SQL UDFs, which Spark inlines into the calling query.

They reuse the patterns in ``markup`` and ``text`` and give the same results with no Python worker.
Spark cannot call a SQL UDF inside a lambda or a generator, so compute it as a column first.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from storytide.functions import markup, text


def _quote_sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


_ENTITY_NAME_SQL = "substring_index(piece, ';', 1)"
_CODE_POINT_SQL = f"""coalesce(
    try_cast(regexp_extract({_ENTITY_NAME_SQL}, {_quote_sql_string(markup.DECIMAL_REFERENCE)}) AS INT),
    try_cast(conv(regexp_extract({_ENTITY_NAME_SQL}, {_quote_sql_string(markup.HEX_REFERENCE)}), 16, 10) AS INT)
)"""
_DECODED_ENTITY_SQL = f"""CASE
    WHEN NOT contains(piece, ';') THEN null
    WHEN {_ENTITY_NAME_SQL} RLIKE {_quote_sql_string(markup.NUMERIC_REFERENCE)} THEN translate(
        decode(unhex(format_string({_quote_sql_string(markup.UTF_32_HEX_FORMAT)}, if(
            {_CODE_POINT_SQL} BETWEEN 1 AND {0x10FFFF} AND {_CODE_POINT_SQL} NOT BETWEEN {0xD800} AND {0xDFFF},
            {_CODE_POINT_SQL},
            {markup.REPLACEMENT_CHARACTER}
        ))), 'UTF-32'),
        {_quote_sql_string(markup.C1_CONTROL_CHARACTERS)},
        {_quote_sql_string(markup.WINDOWS_1252_CHARACTERS)}
    )
    ELSE from_json({_quote_sql_string(markup.get_named_entities_json())}, 'map<string,string>')[{_ENTITY_NAME_SQL}]
END"""
_WORDS_SQL = f"array_remove(split(text, {_quote_sql_string(text.WHITE_SPACE)}), '')"

# Maps each function signature to its SQL body.
SQL_FUNCTION_DEFINITIONS = {
    "paragraphs(body STRING) RETURNS ARRAY<STRING>": f"""transform(
        regexp_extract_all(
            regexp_replace(body, {_quote_sql_string(markup.NON_CONTENT_HTML)}, ''), {_quote_sql_string(markup.PARAGRAPH)}
        ),
        content -> regexp_replace(content, {_quote_sql_string(markup.TAG_OR_UNCLOSED_TAG)}, '$1')
    )""",
    "decode_references(text STRING) RETURNS STRING": f"""array_join(transform(
        split(text, '&'),
        (piece, place) -> if(place = 0, piece, coalesce(
            {_DECODED_ENTITY_SQL} || substr(piece, instr(piece, ';') + 1), '&' || piece
        ))
    ), '')""",
    "paragraph_text(body STRING) RETURNS STRING": """
        decode_references(array_join(paragraphs(body), ' '))
    """,
    "clean_text(text STRING) RETURNS STRING": f"""regexp_extract(
        regexp_replace(regexp_replace(regexp_replace(
            replace(lower(text), {_quote_sql_string(text.LINE_FEED)}),
            {_quote_sql_string(text.SYMBOL_OR_HANDLE)}, ''), {_quote_sql_string(text.LINK)}, ''),
            {_quote_sql_string(text.REPEATED_BLANKS)}, ''
        ),
        {_quote_sql_string(text.TRIM_ONE_SPACE_PATTERN)}
    )""",
    "words(text STRING) RETURNS ARRAY<STRING>": _WORDS_SQL,
    # A lambda here would disable codegen and copy the input row for every word.
    "numbered_words(text STRING) RETURNS TABLE(token_position INT, token STRING)": f"""
        SELECT inline(CASE WHEN text RLIKE {_quote_sql_string(f"[^{text.WHITE_SPACE}]")}
            THEN arrays_zip(sequence(1, size({_WORDS_SQL})), {_WORDS_SQL})
        END)
    """,
}


def register_text_functions(spark: SparkSession) -> None:
    """Register ``SQL_FUNCTION_DEFINITIONS`` as temporary functions, replacing existing ones."""
    for signature, body in SQL_FUNCTION_DEFINITIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")

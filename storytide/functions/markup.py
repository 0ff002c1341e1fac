"""Extract paragraph text from HTML. No DOM is built, so malformed markup cannot fail a job."""

from __future__ import annotations

import html
import json
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    conv,
    decode,
    format_string,
    from_json,
    instr,
    left,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    substr,
    transform,
    translate,
    try_element_at,
    unhex,
    when,
)

# Matches comments, scripts and styles. If unclosed, the match extends to the end of the text.
NON_CONTENT_HTML = (
    r"(?is)<(?:!--.*?(?:-->|\z)|(script|style)(?![^\s/>]).*?(?:</\1\s*>|\z))"
)
PARAGRAPH_START = r"<p(?:[\s/][^>]*+)?>"
PARAGRAPH_END = r"</(?:p|div|article|section|body)\s*>"
# Possessive quantifiers avoid backtracking and stack overflows on long paragraphs.
PARAGRAPH = (
    f"(?i){PARAGRAPH_START}([^<]*+(?:(?!{PARAGRAPH_START}|{PARAGRAPH_END})<[^<]*+)*+)"
)
# The second alternative consumes an unclosed "<" and the remaining text to avoid rescanning it.
TAG_OR_UNCLOSED_TAG = r"<[^>]*+>|(<[^>]*+)"

NUMERIC_REFERENCE = r"^#(?:[0-9]+|[xX]\p{XDigit}+)\z"
# Seven digits cover all Unicode code points; longer numbers do not match and count as invalid.
DECIMAL_REFERENCE = r"^#0*([0-9]{1,7})\z"
HEX_REFERENCE = r"^#[xX]0*(\p{XDigit}{1,7})\z"
# Prepend a byte order mark (BOM) so that a decoded U+FEFF is not mistaken for one.
UTF_32_HEX_FORMAT = "0000FEFF%08X"
REPLACEMENT_CHARACTER = 0xFFFD
# HTML interprets numeric references in the C1 control range as Windows-1252.
C1_CONTROL_CHARACTERS = "".join(map(chr, range(0x80, 0xA0)))
WINDOWS_1252_CHARACTERS = "".join(
    html.unescape(f"&#{ord(char)};") for char in C1_CONTROL_CHARACTERS
)
# Spark map lookups are linear scans, so the most common entities go first.
COMMON_REFERENCES = ("amp", "quot", "lt", "gt", "nbsp", "copy", "middot", "apos")


def paragraphs(body: Column) -> Column:
    """Extract each paragraph's content with tags stripped and HTML entities still encoded.

    A paragraph extends from a ``p`` start tag to the next ``p`` start tag, its own end tag, the
    end tag of an enclosing block, or the end of the text.
    """

    def strip_tags(content: Column) -> Column:
        stripped = regexp_replace(content, TAG_OR_UNCLOSED_TAG, "$1")
        return when(content.contains("<"), stripped).otherwise(content)

    visible_html = regexp_replace(body, NON_CONTENT_HTML, "")
    return transform(regexp_extract_all(visible_html, lit(PARAGRAPH), 1), strip_tags)


def join_paragraphs(contents: Column) -> Column:
    """Join the output of ``paragraphs`` with spaces and decode HTML entities."""
    return decode_references(array_join(contents, " "))


def paragraph_text(body: Column) -> Column:
    """Return all paragraph text in an HTML body: empty if there is none, null for a null body."""
    return join_paragraphs(paragraphs(body))


def decode_references(text: Column) -> Column:
    """Decode named and numeric HTML entities in a single pass, leaving unknown ones unchanged."""

    def decode_segment(segment: Column, index: Column) -> Column:
        end = instr(segment, ";")
        name = left(segment, end - 1)
        character = when(name.startswith("#"), _decode_numeric_entity(name)).when(
            end > 1, _decode_named_entity(name)
        )
        decoded = concat(character, substr(segment, end + 1))
        return when(index == 0, segment).otherwise(
            coalesce(decoded, concat(lit("&"), segment))
        )

    return array_join(transform(split(text, "&"), decode_segment), "")


def get_named_entities_json() -> str:
    """Return a JSON object that maps every HTML entity name to its characters."""
    names = [*COMMON_REFERENCES, *(key[:-1] for key in html5 if key.endswith(";"))]
    return json.dumps({key: html5[f"{key};"] for key in names})


def _decode_named_entity(name: Column) -> Column:
    return try_element_at(
        from_json(lit(get_named_entities_json()), "map<string,string>"), name
    )


def _decode_numeric_entity(name: Column) -> Column:
    decimal = regexp_extract(name, DECIMAL_REFERENCE, 1)
    hexadecimal = conv(regexp_extract(name, HEX_REFERENCE, 1), 16, 10)
    code_point = coalesce(decimal.try_cast("int"), hexadecimal.try_cast("int"))
    is_valid = code_point.between(1, 0xD7FF) | code_point.between(0xE000, 0x10FFFF)
    utf32_hex = format_string(
        UTF_32_HEX_FORMAT, when(is_valid, code_point).otherwise(REPLACEMENT_CHARACTER)
    )
    decoded = decode(unhex(utf32_hex), "UTF-32")
    character = translate(decoded, C1_CONTROL_CHARACTERS, WINDOWS_1252_CHARACTERS)
    return when(name.rlike(NUMERIC_REFERENCE), character)

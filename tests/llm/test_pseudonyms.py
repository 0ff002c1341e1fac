"""All numbers, addresses, keys and credentials in this module are synthetic test data."""

import ipaddress
import re
from datetime import date, datetime, timedelta
from hashlib import sha256
from itertools import product

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from storytide.llm.feistel import FeistelCipher
from storytide.llm.pseudonyms import pseudonymize, depseudonymize
from storytide.llm.queries import pseudonymize_documents
from tests.compare import sort_rows, get_physical_plan, rows_of
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, assert_no_python_udfs, documents

SECRET_KEY = "key of the tests"
PII_VALUES = {
    "4111 1111 1111 1111": "card",
    "4111111111111111": "card",
    "4111111111111112": "card",
    "3782-822463-10005": "card",
    "+1 (212) 555-0143": "phone",
    "212.555.0143": "phone",
    "+44 20 7946 0958": "phone",
    "219-09-9999": "social_security",
    "192.0.2.17": "ip_address",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "zoé.doe+1@mail.example.org": "email",
    'token = "0123456789abcdef0123"': "secret",
    "password: Hunter2Hunter2": "secret",
    "1980-03-25": "date",
    "25.03.1980": "date",
    "03/25/1980": "date",
    "25/03/1980": "date",
    "25 March 1980": "date",
    "March 25, 1980": "date",
    "2000-02-29": "date",
    "3/5/1980": "date",
    "25/3/1980": "date",
    "BE68 5390 0754 7034": "iban",
    "ES91 2100 0418 4502 0005 1332": "iban",
}
NON_PII_TEXT = (
    "Version 2.0 of 1999 costs 12,345.67; 2023-02-30, 1850-01-01, 999.1.1.1, 1.2.3.4.5, "
    "666-12-3456, GB00 WEST 1234 5698 7654 32, x4111111111111111, secret: understanding, "
    "ISBN 9780306406157 at 1700000000000 ms, parcel 4000000000000000001"
)
ROWS = [
    *((doc_id, f"({value})") for doc_id, value in enumerate(PII_VALUES)),
    (100, NON_PII_TEXT),
    (101, " ".join(PII_VALUES)),
    (102, f"{LONG_TEXT} 192.0.2.17"),
    (103, " ".join(str(date(2023, 12, 1) + timedelta(days)) for days in range(400))),
    *EDGE_CASE_ROWS,
]


def extract_digits(value):
    return re.sub(r"\D", "", value)


def passes_luhn(value):
    weighted = [
        int(digit) * (1 + i % 2)
        for i, digit in enumerate(reversed(extract_digits(value)))
    ]
    return sum(n // 10 + n % 10 for n in weighted) % 10 == 0


@pytest.fixture(scope="module")
def rewritten(spark):
    return pseudonymize(documents(spark, ROWS), SECRET_KEY).collect()


@pytest.fixture(scope="module")
def pseudonyms(rewritten):
    return {value: row.text[1:-1] for value, row in zip(PII_VALUES, rewritten)}


def test_feistel_cipher_is_an_invertible_keyed_permutation(spark):
    cipher = FeistelCipher(SECRET_KEY, "tweak")
    radices = lit([3, 10, 7])
    plaintext_df = spark.range(210).selectExpr(
        "array(id % 3, id % 10, id % 7) AS plain"
    )
    result = plaintext_df.withColumn(
        "image", cipher.permute(col("plain"), radices)
    ).withColumns(
        {
            "back": FeistelCipher(SECRET_KEY, "tweak", inverse=True).permute(
                col("image"), radices
            ),
            "other": FeistelCipher("another key", "tweak").permute(
                col("plain"), radices
            ),
        }
    )
    result = result.collect()
    assert sorted(row.image for row in result) == sorted(row.plain for row in result)
    assert all(row.back == row.plain for row in result)
    assert sum(row.image in (row.plain, row.other) for row in result) < 10


def test_feistel_cipher_matches_python_reference(spark):
    radices = [3, 10, 7, 26, 2]
    state = [2, 0, 6, 11, 1]
    ciphertext_df = spark.range(1).select(
        FeistelCipher(SECRET_KEY, "tweak").permute(lit(state), lit(radices))
    )
    for round_index in range(10):
        half = state[1 - round_index % 2 :: 2]
        seed = sha256(
            f"{SECRET_KEY}|tweak|{round_index}|{radices}|{half}".encode()
        ).hexdigest()
        for position in range(round_index % 2, len(state), 2):
            offset = int(sha256(f"{seed}|{position}".encode()).hexdigest()[:14], 16)
            state[position] = (state[position] + offset) % radices[position]
    assert ciphertext_df.first()[0] == state


def test_adjacent_text_does_not_affect_detection_or_pseudonyms(spark, pseudonyms):
    cases = [
        ("IBAN {} BIC GKCCBEBB", "BE68 5390 0754 7034"),
        ("{} EUR 50", "ES91 2100 0418 4502 0005 1332"),
        ("Ref AB12 {} or BE12 {}", "4111 1111 1111 1111", "4111 1111 1111 1111"),
        ("🙂 {}T10:00:00Z and {}", "1980-03-25", "1980-03-25"),
        *(("{} {}", *pair) for pair in product(PII_VALUES, repeat=2)),
    ]
    rows = [
        (doc_id, template.format(*values))
        for doc_id, (template, *values) in enumerate(cases)
    ]
    actual = rows_of(
        pseudonymize(documents(spark, rows), SECRET_KEY).select("doc_id", "text")
    )
    expected = [
        template.format(*map(pseudonyms.get, values)) for template, *values in cases
    ]
    assert [text for _, text in actual] == expected
    assert (
        rows_of(
            depseudonymize(documents(spark, actual), SECRET_KEY).select(
                "doc_id", "text"
            )
        )
        == rows
    )


def test_detects_and_replaces_every_pii_type(rewritten, pseudonyms):
    for (value, pii_type), row in zip(PII_VALUES.items(), rewritten):
        assert (
            row.replacements == [(pii_type, pseudonyms[value])]
            and pseudonyms[value] != value
        )
        if not re.search("March", value):
            assert re.sub(r"\w", "x", pseudonyms[value]) == re.sub(r"\w", "x", value)


def test_pseudonyms_preserve_checksum_and_format_validity(pseudonyms):
    for card in (value for value, pii_type in PII_VALUES.items() if pii_type == "card"):
        assert passes_luhn(pseudonyms[card]) == passes_luhn(card)
    iban = pseudonyms["GB82 WEST 1234 5698 7654 32"].replace(" ", "")
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    assert ipaddress.ip_address(pseudonyms["192.0.2.17"])
    assert date.fromisoformat(pseudonyms["2000-02-29"])


def test_pseudonyms_are_consistent_across_formats_and_documents(rewritten, pseudonyms):
    texts = {row.doc_id: row.text for row in rewritten}
    assert texts[101] == " ".join(pseudonyms.values())
    assert texts[102] == f"{LONG_TEXT} {pseudonyms['192.0.2.17']}"
    assert (
        extract_digits(pseudonyms["4111 1111 1111 1111"])
        == pseudonyms["4111111111111111"]
    )
    assert extract_digits(pseudonyms["+1 (212) 555-0143"]) == "1" + extract_digits(
        pseudonyms["212.555.0143"]
    )
    date_formats = [
        "%Y-%m-%d",
        "%d.%m.%Y",
        "%m/%d/%Y",
        "%d/%m/%Y",
        "%d %B %Y",
        "%B %d, %Y",
    ]
    pseudonym_by_format = {
        fmt: pseudonyms[date(1980, 3, 25).strftime(fmt)] for fmt in date_formats
    }
    assert (
        len({datetime.strptime(text, fmt) for fmt, text in pseudonym_by_format.items()})
        == 1
    )
    assert len(set(map(date.fromisoformat, texts[103].split()))) == 400


def test_preserves_non_pii_text_and_other_columns(rewritten):
    unchanged_rows = [
        (row.doc_id, row.text) for row in rewritten if row.replacements == []
    ]
    assert unchanged_rows == [(100, NON_PII_TEXT), *EDGE_CASE_ROWS]
    assert {row.row for row in rewritten} == {"mine"}


def test_depseudonymize_restores_original_text(spark, rewritten):
    restored_df = depseudonymize(
        documents(spark, [(row.doc_id, row.text) for row in rewritten]), SECRET_KEY
    )
    assert rows_of(restored_df.select("doc_id", "text")) == sort_rows(ROWS)


def test_accepts_empty_input_and_rejects_empty_key(spark):
    assert pseudonymize(documents(spark, []), SECRET_KEY).collect() == []
    with pytest.raises(ValueError):
        pseudonymize(documents(spark, []), "")


def test_query_modifies_only_documents_with_pii(spark, medium_sample):
    pii_pattern = re.compile(
        r"\S+@\S+|\d{16}|\d+(?:\.\d+){3}|\(\d{3}\) \d{3}-\d{4}|[\da-fA-F]{40}"
    )
    source_rows = pq.read_table(f"{medium_sample}/documents.parquet").to_pylist()
    result_df = pseudonymize_documents(spark, medium_sample)
    texts = {row.doc_id: row.text for row in result_df.collect()}
    for row in source_rows:
        pii_values, text = pii_pattern.findall(row["text"]), texts[row["doc_id"]]
        assert not any(value in text for value in pii_values) and (
            pii_values or text == row["text"]
        )
    assert_no_python_udfs(result_df)
    assert "Exchange" not in get_physical_plan(result_df)

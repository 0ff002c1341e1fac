"""Detection patterns, validation and format-preserving pseudonymization for each type of PII.

Every pseudonym matches the same pattern and passes the same validation as the original, so the
inverse permutation can detect it and restore the original value.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_join,
    array_position,
    call_function,
    coalesce,
    concat,
    concat_ws,
    conv,
    format_string,
    instr,
    left,
    lit,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    reverse,
    size,
    split,
    struct,
    substr,
    substring,
    try_to_timestamp,
    when,
    zip_with,
)

from storytide.llm.expressions import nested_literal, case_when, let, interleave
from storytide.llm.feistel import FeistelCipher


class PiiFormat(NamedTuple):
    """A PII type. ``rewrite`` returns the pseudonym for a ``pattern`` match, or null if invalid."""

    kind: str
    pattern: str
    rewrite: Callable[[Column, FeistelCipher], Column]


def _letters(first: str, last: str) -> str:
    return "".join(filter(str.isalpha, map(chr, range(ord(first), ord(last) + 1))))


DIGITS = (string.digits,)
ALPHANUMERIC = (string.digits, string.ascii_lowercase, string.ascii_uppercase)
# ASCII alphanumerics plus accented Latin, Greek and Cyrillic letters.
EMAIL_ALPHABETS = (*ALPHANUMERIC, *map(_letters, "ßÀαΑаА", "ÿÞωΩяЯ"))

OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
SECRET_PREFIX = (
    r"""(?i:token|secret|password|passwd|(?:api|access|secret)[_-]?key)["']?\h*[:=]\h*["']?"""
    r"|AKIA|gh[opsu]_|sk_live_|xox[bp]-"
)
SECRET_VALUE = r"[\w+/-]{12,}+"
NATIONAL_DIGITS = 10
STANDARD_CARD_DIGITS = 16

# Country codes from the IBAN registry (ISO 13616), keyed by IBAN length.
IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
IBAN = "|".join(
    rf"(?:{countries.replace(' ', '|')})\d\d(?: ?[A-Z\d]){{{length - 4}}}"
    for length, countries in IBAN_COUNTRIES_BY_LENGTH.items()
)

MONTH = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
DATE_PATTERNS = {
    "yyyy-MM-dd": r"\d{4}-\d\d-\d\d",
    "dd.MM.yyyy": r"\d\d\.\d\d\.\d{4}",
    "MM/dd/yyyy": r"\d\d/\d\d/\d{4}",
    "dd/MM/yyyy": r"\d\d/\d\d/\d{4}",
    "M/d/yyyy": r"[1-9]\d?/[1-9]\d?/\d{4}",
    "d/M/yyyy": r"[1-9]\d?/[1-9]\d?/\d{4}",
    "d MMMM yyyy": rf"[1-9]\d? {MONTH} \d{{4}}",
    "MMMM d, yyyy": rf"(?=[A-S]){MONTH} [1-9]\d?, \d{{4}}",
}
YEARS = range(1900, 2100)


def _permute_characters(
    text: Column, cipher: FeistelCipher, alphabets: Sequence[str]
) -> Column:
    """Encrypt each character within its own alphabet; others pass through and are not cipher input."""
    char_class = f"[{''.join(alphabets)}]"

    def encode_symbol(symbol: Column) -> Column:
        symbol_alphabet = F.filter(
            lit(list(alphabets)), lambda alphabet: alphabet.contains(symbol)
        )[0]
        return struct(
            symbol_alphabet.alias("alphabet"),
            (instr(symbol_alphabet, symbol) - 1).alias("digit"),
        )

    def permute_symbols(symbols: Column) -> Column:
        radices = F.transform(symbols["alphabet"], lambda alphabet: F.length(alphabet))
        digits = cipher.permute(symbols["digit"], radices)
        return zip_with(
            symbols["alphabet"],
            digits,
            lambda alphabet, digit: substring(alphabet, digit + 1, 1),
        )

    symbols = F.transform(regexp_extract_all(text, lit(char_class), 0), encode_symbol)
    return interleave(split(text, char_class), let(symbols, permute_symbols))


def _transform_middle_group(
    value: Column, pattern: str, transform: Callable[[Column], Column]
) -> Column:
    """Apply ``transform`` to the second of the three capture groups in ``pattern``."""
    prefix, middle, suffix = (
        regexp_extract(value, f"^{pattern}$", group) for group in (1, 2, 3)
    )
    return concat(prefix, let(middle, transform), suffix)


def _pseudonymize_email(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize an email address, preserving its top-level domain."""
    return _transform_middle_group(
        value,
        r"()(.*)(\..*)",
        lambda name: _permute_characters(name, cipher, EMAIL_ALPHABETS),
    )


def _pseudonymize_secret(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize a secret, preserving its label or prefix.

    A value with no digits is treated as an ordinary word unless it is hex or 16 uppercase letters.
    """

    def permute_secret(secret: Column) -> Column:
        alphabets_by_pattern = {
            "^[0-9a-f]+$": ["0123456789abcdef"],
            "^[0-9A-F]+$": ["0123456789ABCDEF"],
            r"\d|^[A-Z]{16}$": ALPHANUMERIC,
        }
        return case_when(
            (secret.rlike(pattern), _permute_characters(secret, cipher, alphabets))
            for pattern, alphabets in alphabets_by_pattern.items()
        )

    return _transform_middle_group(
        value, f"({SECRET_PREFIX})({SECRET_VALUE})(.*)", permute_secret
    )


def _pseudonymize_phone(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize the last ten digits, so a number maps consistently with or without a country code."""
    national_pattern = rf"(.*?)((?:\d\D*){{1,{NATIONAL_DIGITS}}})()"
    return _transform_middle_group(
        value,
        national_pattern,
        lambda number: _permute_characters(number, cipher, DIGITS),
    )


def _pseudonymize_card(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize a card number, preserving its first digit and Luhn remainder so it stays valid.

    Standard-length numbers are always accepted, since they may be mistyped. Other lengths must
    pass the Luhn check and start with a known issuer digit.
    """

    def append_check_digit(payload: Column) -> Column:
        luhn_delta = _luhn_sum(value) - _luhn_sum(concat(payload, lit("0")))
        return concat(payload, pmod(luhn_delta, lit(10)).cast("string"))

    is_standard_length = regexp_count(value, lit(r"\d")) == STANDARD_CARD_DIGITS
    is_valid = is_standard_length | value.rlike("^[2-6]") & (_luhn_sum(value) % 10 == 0)
    payload = _transform_middle_group(
        value, "(.)(.*)().", lambda digits: _permute_characters(digits, cipher, DIGITS)
    )
    return when(is_valid, let(payload, append_check_digit))


def _luhn_sum(number: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return when((index % 2 == 0) | (digit == 9), digit).otherwise(2 * digit % 9)

    reversed_digits = reverse(regexp_extract_all(number, lit(r"\d"), 0)).cast(
        "array<int>"
    )
    return aggregate(
        F.transform(reversed_digits, weight_digit), lit(0), lambda a, b: a + b
    )


def _pseudonymize_iban(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize an IBAN, preserving the country and recomputing check digits (ISO 7064, mod 97)."""
    country = left(value, lit(2))
    account = substr(value, lit(5))

    def update_remainder(remainder: Column, symbol: Column) -> Column:
        number = conv(symbol, 36, 10).cast("int")
        return (remainder * when(number > 9, 100).otherwise(10) + number) % 97

    def build_iban(bban: Column) -> Column:
        symbols = regexp_extract_all(concat(bban, country, lit("00")), lit(r"\w"), 0)
        check_digits = 98 - aggregate(symbols, lit(0), update_remainder)
        return concat(country, format_string("%02d", check_digits), bban)

    return when(
        build_iban(account) == value,
        let(_permute_characters(account, cipher, ALPHANUMERIC), build_iban),
    )


def _pseudonymize_ssn(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize a valid SSN: area 001 to 899 excluding 666, with a non-zero group and serial."""
    area, group, serial = (split(value, "-")[n].cast("int") for n in range(3))
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    digits = array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)

    def format_ssn(permuted: Column) -> Column:
        new_area = permuted[0] + 1 + (permuted[0] + 1 >= 666).cast("int")
        return format_string(
            "%03d-%02d-%04d", new_area, permuted[1] + 1, permuted[2] + 1
        )

    return when(is_valid, let(cipher.permute(digits, lit([898, 99, 9999])), format_ssn))


def _pseudonymize_ip_address(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize an IPv4 address, preserving the number of digits in each octet."""
    octets = split(value, r"\.")
    lower_bounds = F.transform(
        octets, lambda octet: lit([0, 10, 100])[F.length(octet) - 1]
    )
    radices = F.transform(octets, lambda octet: lit([10, 90, 156])[F.length(octet) - 1])
    digits = zip_with(
        octets.cast("array<int>"), lower_bounds, lambda octet, low: octet - low
    )
    new_octets = zip_with(
        cipher.permute(digits, radices), lower_bounds, lambda digit, low: digit + low
    )
    return array_join(new_octets.cast("array<string>"), ".")


def _build_date_domains() -> list[dict]:
    """Group dates into permutation domains that preserve field widths and day/month ambiguity."""
    days_by_domain = defaultdict(list)
    for day in (date(2001, 1, 1) + timedelta(n) for n in range(365)):
        days_by_domain[day.month > 9, day.day > 9, day.day > 12].append(f"{day:%m-%d}")
    leap_day_domain = {"days": ["02-29"], "years": list(YEARS[4::4])}
    return [
        *({"days": days, "years": list(YEARS)} for days in days_by_domain.values()),
        leap_day_domain,
    ]


def _pseudonymize_date(value: Column, cipher: FeistelCipher) -> Column:
    """Map a valid date from 1900 to 2099 to another, consistently across date formats."""
    domains = nested_literal(
        _build_date_domains(), "array<struct<days: array<string>, years: array<int>>>"
    )

    def try_parse_date(date_format: str) -> Column:
        day = try_to_timestamp(value, lit(date_format)).cast("date")
        is_valid = F.year(day).between(YEARS[0], YEARS[-1])
        return when(
            is_valid, struct(day.alias("day"), lit(date_format).alias("layout"))
        )

    def permute_date(parsed: Column) -> Column:
        month_day = F.date_format(parsed["day"], "MM-dd")
        year = F.year(parsed["day"])

        def permute_in_domain(domain: Column) -> Column:
            days, years = domain["days"], domain["years"]
            digits = array(
                array_position(days, month_day) - 1, array_position(years, year) - 1
            )
            permuted = cipher.permute(digits, array(size(days), size(years)))
            return let(
                permuted,
                lambda indices: concat_ws(
                    "-", years[indices[1]], days[indices[0]]
                ).cast("date"),
            )

        matching_domain = F.filter(
            domains, lambda domain: array_contains(domain["days"], month_day)
        )[0]
        formatted = call_function(
            "date_format", let(matching_domain, permute_in_domain), parsed["layout"]
        )
        return when(parsed.isNotNull(), formatted)

    return let(coalesce(*map(try_parse_date, DATE_PATTERNS)), permute_date)


# If several patterns match at the same position, the first that passes validation takes precedence.
PII_FORMATS = (
    PiiFormat(
        "email",
        r"[\w\p{L}.%+-]{1,64}+@(?:[\p{L}\d-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        _pseudonymize_email,
    ),
    PiiFormat(
        "secret", f"(?:{SECRET_PREFIX}){SECRET_VALUE}[\"']?", _pseudonymize_secret
    ),
    PiiFormat("iban", rf"(?=[A-Z]{{2}}\d)(?:{IBAN})", _pseudonymize_iban),
    PiiFormat(
        "card",
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
        _pseudonymize_card,
    ),
    PiiFormat(
        "ip_address",
        rf"(?=\d)(?<!\d\.){OCTET}(?:\.{OCTET}){{3}}(?!\.\d)",
        _pseudonymize_ip_address,
    ),
    PiiFormat("social_security", r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    PiiFormat(
        "date", "|".join(dict.fromkeys(DATE_PATTERNS.values())), _pseudonymize_date
    ),
    PiiFormat(
        "phone",
        r"(?=[\d+(])(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        rf"|\+\d(?:[ ().-]{{0,2}}\d){{7,14}}(?![./-]\d|(?<= \d| \d\d) {MONTH} \d{{4}})",
        _pseudonymize_phone,
    ),
)

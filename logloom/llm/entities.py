"""Regex patterns for detecting PII, and column expressions that classify and normalize the matches."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from logloom.functions.records import let
from logloom.llm.names import FEMALE, GIVEN_NAMES, MALE, TITLES

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = "[0-9A-Fa-f]{1,4}"
_NUMBER_START = r"(?<![\p{L}\d_])(?<!\d\.)"
_NUMBER_END = r"(?![\p{L}\d_]|\.\d)"

EMAIL_PATTERN = r"[\p{L}\d._%+-]++@(?:[\p{L}\d-]++\.){1,8}\p{L}{2,}"

# Single Euro Payments Area (SEPA) country codes, keyed by IBAN length.
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK|FI|NL",
    19: "SI",
    20: "AT|EE|LT|LU",
    21: "CH|HR|LI|LV",
    22: "BG|DE|GB|IE|VA",
    23: "GI",
    24: "AD|CZ|ES|RO|SE|SK",
    25: "PT",
    26: "IS",
    27: "FR|GR|IT|MC|SM",
    28: "CY|HU|PL",
    31: "MT",
}

# Entity kinds whose separators are ignored when comparing values.
GROUPED_NUMBER_KINDS = ("iban", "ssn", "card", "phone")

# Listed in order of match precedence.
NUMBER_PATTERNS = {
    "iban": "|".join(
        rf"(?:{codes})\d\d(?: ?[A-Z\d]){{{length - 4}}}"
        for length, codes in _IBAN_COUNTRIES_BY_LENGTH.items()
    ),
    "ip": rf"(?:{_OCTET}\.){{3}}{_OCTET}",
    # Match only public addresses (starting with 2 or 3); others are easily confused with identifiers in source code.
    "ipv6": (
        f"[23][0-9A-Fa-f]{{3}}(?:(?::{_HEXTET}){{7}}|(?::{_HEXTET}){{1,6}}::(?:{_HEXTET}(?::{_HEXTET}){{0,4}})?)"
    ),
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "card": r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
    "phone": (
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
        r"|\+\d{1,3}(?: ?\(\d{1,4}\))?(?:[ -]?\d){7,12}"
    ),
}

_IDENTIFIER_PATTERN = rf"(?<![\p{{L}}\d._%+-]){EMAIL_PATTERN}|(?=[0-9A-Z(+]){_NUMBER_START}(?:{'|'.join(NUMBER_PATTERNS.values())}){_NUMBER_END}"
_COUNTRY_CODE_PATTERN = r"^\+(?:\d{1,3}(?=\D)|[17]|\d\d)"

_NAME_PATTERN = (
    r"(?:\p{Lu}')?\p{Lu}[\p{Ll}\p{M}]++(?:-?\p{Lu}[\p{Ll}\p{M}]++)?+(?!\p{L})"
)
_TITLE_PATTERN = rf"(?:(?:{'|'.join(TITLES.values())}) ){{1,3}}"
_GIVEN_NAME_PATTERN = "|".join(name for names in GIVEN_NAMES.values() for name in names)
# The leading lookahead is a cheap check that rejects most positions early.
_PERSON_PATTERN = rf"(?![ -@a-z])(?<!\p{{L}})(?:{_TITLE_PATTERN}{_NAME_PATTERN}(?: {_NAME_PATTERN})?|(?:(?:{_GIVEN_NAME_PATTERN}) ){{1,2}}{_NAME_PATTERN})"


def may_have_mentions(text: Column) -> Column:
    """Return whether the pattern from `build_mention_pattern` matches anywhere in `text`."""
    return (text.rlike("[0-9@]") & text.rlike(_IDENTIFIER_PATTERN)) | text.rlike(
        _PERSON_PATTERN
    )


def extract_name_parts(text: Column) -> Column:
    """Extract the distinct parts of person names as structs of `word`, `kind` (given or family) and `gender`.

    A name is detected by a preceding title, or by a known given name followed by another capitalised word.
    """

    def parse_name(full_name: Column) -> Column:
        words = F.split(F.regexp_replace(full_name, f"^{_TITLE_PATTERN}", ""), " ")
        title_gender = first_matching_name(
            {
                gender: full_name.rlike(f"^(?:{TITLES[gender]}) ")
                for gender in (FEMALE, MALE)
            }
        )
        gender = F.coalesce(title_gender, lookup_gender(words[0]))

        def build_name_part(word: Column, index: Column) -> Column:
            kind = F.when(index == F.size(words) - 1, "family").otherwise("given")
            return F.struct(
                word.alias("word"), kind.alias("kind"), gender.alias("gender")
            )

        return F.transform(words, build_name_part)

    return F.array_distinct(
        F.flatten(
            F.transform(
                F.regexp_extract_all(text, F.lit(_PERSON_PATTERN), 0), parse_name
            )
        )
    )


def build_mention_pattern(name_parts: Column) -> Column:
    """Build a per-document regex matching any PII address or number, or any of `name_parts` as written or uppercased."""
    variants = F.concat(
        name_parts["word"], F.transform(name_parts["word"], lambda word: F.upper(word))
    )
    alternation = F.array_join(F.sort_array(variants, asc=False), "|")
    full_pattern = F.concat(
        F.lit(_IDENTIFIER_PATTERN + r"|(?=\p{Lu})(?<!\p{L})(?:"),
        alternation,
        F.lit(r")(?!\p{L})"),
    )
    return F.when(F.size(name_parts) > 0, full_pattern).otherwise(_IDENTIFIER_PATTERN)


def resolve_entity(mention: Column, name_parts: Column) -> Column:
    """Resolve a mention to a struct of `kind`, canonical `value` and `gender`. `kind` is null for false positives."""
    stripped = F.regexp_replace(
        F.regexp_replace(mention, _COUNTRY_CODE_PATTERN, ""), "[^0-9A-Z]", ""
    )
    kind_checks = {
        kind: mention.rlike(f"^(?:{pattern})$")
        for kind, pattern in {"email": EMAIL_PATTERN, **NUMBER_PATTERNS}.items()
    }
    kind_checks["card"] &= luhn_sum(stripped) % 10 == 0
    kind_checks["iban"] &= iban_remainder(stripped) == 1
    name_part = F.get(
        F.filter(
            name_parts, lambda part: mention.isin(part["word"], F.upper(part["word"]))
        ),
        0,
    )

    def build_entity(kind: Column) -> Column:
        value = F.when(kind == "email", F.lower(mention)).when(
            kind.isin(*GROUPED_NUMBER_KINDS), stripped
        )
        value = value.when(kind == "ipv6", _normalize_ipv6(mention)).otherwise(
            F.coalesce(name_part["word"], mention)
        )
        return F.struct(
            kind.alias("kind"),
            value.alias("value"),
            name_part["gender"].alias("gender"),
        )

    return let(
        F.coalesce(first_matching_name(kind_checks), name_part["kind"]), build_entity
    )


def _normalize_ipv6(ipv6: Column) -> Column:
    """Lowercase an IPv6 address, expand `::` and strip leading zeros."""
    zeros = F.repeat(F.lit("0:"), 8 - F.regexp_count(ipv6, F.lit(_HEXTET)))
    expanded = F.btrim(
        F.replace(F.lower(ipv6), F.lit("::"), F.concat(F.lit(":"), zeros)), F.lit(":")
    )
    return F.regexp_replace(expanded, r"\b0+\B", "")


def extract_country_code(mention: Column) -> Column:
    return F.regexp_extract(mention, _COUNTRY_CODE_PATTERN, 0)


def lookup_gender(given_name: Column) -> Column:
    """Return the gender of a known given name, or null if the name is unknown."""
    return F.coalesce(
        *(
            F.when(given_name.isin(names), gender)
            for (_, gender), names in GIVEN_NAMES.items()
        )
    )


def luhn_sum(digits: Column) -> Column:
    """Compute the Luhn checksum of a card number. The number is valid if the sum is a multiple of 10."""

    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            F.ascii(
                F.when(index % 2 == 0, digit).otherwise(
                    F.translate(digit, "0123456789", "0246813579")
                )
            )
            - 48
        )

    return F.aggregate(
        F.transform(F.split(F.reverse(digits), ""), weight_digit),
        F.lit(0),
        lambda acc, x: acc + x,
    )


def iban_remainder(iban: Column) -> Column:
    """Compute the mod-97 checksum of an IBAN without spaces, mapping A-Z to 10-35. A valid IBAN gives 1."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        return F.concat(remainder.cast("string"), F.conv(char, 36, 10)).cast("int") % 97

    return F.aggregate(
        F.split(F.regexp_replace(iban, "^(.{4})(.*)", "$2$1"), ""),
        F.lit(0),
        update_remainder,
    )


def first_matching_name(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or null if there is none."""
    return F.coalesce(
        *(F.when(condition, name) for name, condition in conditions.items())
    )

"""Pseudonymize PII by deriving a unique surrogate for each entity in a corpus from a secret key."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import count
from string import ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.frames import materialize, union_all
from logloom.llm.columns import interleave
from logloom.llm.entities import (
    GROUPED_NUMBER_KINDS,
    extract_country_code,
    first_matching_name,
    lookup_gender,
    iban_remainder,
    luhn_sum,
)
from logloom.llm.names import ALPHABETS, FAMILY_ENDINGS, FEMALE, GIVEN_NAMES, MALE

# A format's value space can be exhausted. Surrogates grow longer after this many attempts, so every entity gets one.
_ATTEMPTS_PER_LENGTH = 3
# Matches an IPv6 group without its leading zeros.
_SIGNIFICANT_HEX_PATTERN = "[1-9A-Fa-f][0-9A-Fa-f]*"


def assign_surrogates(mentions_df: DataFrame, secret_key: str) -> DataFrame:
    """Return `kind`, `value` and `surrogate` for each entity in `mentions_df` (`kind`, `value`, `gender`).

    Each candidate surrogate is derived from the key, the entity's value and the attempt number. A candidate is
    rejected if it collides with a real value in the corpus, an already assigned surrogate or the candidate of a
    smaller value, and the entity is then retried. Most entities succeed on the first attempt, and so get the same
    surrogate in any corpus that uses the same key.
    """
    pending_df = materialize(
        mentions_df.groupBy("kind", "value").agg(F.min("gender").alias("gender"))
    )
    reserved_dfs = [pending_df.select("kind", F.col("value").alias("surrogate"))]
    assigned_dfs = []
    for attempt in count():
        candidates_df = materialize(
            _generate_candidates(pending_df, secret_key, attempt)
        )
        join_keys = ["kind", "surrogate"]
        # The empty string sorts first, so a reserved surrogate is never reassigned.
        collisions_df = (
            union_all(reserved_dfs)
            .join(candidates_df, join_keys, "left_semi")
            .withColumn("value", F.lit(""))
        )
        owners_df = (
            union_all([candidates_df, collisions_df])
            .groupBy(*join_keys)
            .agg(F.min("value").alias("owner"))
        )
        resolved_df = materialize(candidates_df.join(owners_df, join_keys))
        assigned_dfs.append(
            resolved_df.filter("value = owner").select("kind", "value", "surrogate")
        )
        reserved_dfs.append(assigned_dfs[-1].select(join_keys))
        pending_df = resolved_df.filter("value != owner").select(pending_df.columns)
        if pending_df.isEmpty():
            return union_all(assigned_dfs)


def format_surrogate(mention: Column, kind: Column, surrogate: Column) -> Column:
    """Format a surrogate to match the mention's separators and country code, or its letter case."""
    country_code = extract_country_code(mention)
    separators = F.split(F.substr(mention, F.length(country_code) + 1), "[0-9A-Z]")
    ipv6 = interleave(
        F.split(mention, _SIGNIFICANT_HEX_PATTERN),
        F.regexp_extract_all(surrogate, F.lit(_SIGNIFICANT_HEX_PATTERN), 0),
    )
    return (
        F.when(
            kind.isin(*GROUPED_NUMBER_KINDS),
            F.concat(country_code, interleave(separators, F.split(surrogate, ""))),
        )
        .when(
            kind == "ipv6",
            F.when(mention == F.lower(mention), ipv6).otherwise(F.upper(ipv6)),
        )
        .when(mention == F.upper(mention), F.upper(surrogate))
        .otherwise(surrogate)
    )


def _generate_candidates(
    entities_df: DataFrame, secret_key: str, attempt: int
) -> DataFrame:
    def hash_with_key(*parts: Column | str) -> Column:
        return F.sha2(F.concat_ws("\n", F.lit(secret_key), *parts), 256)

    value = F.col("value")
    growth = attempt // _ATTEMPTS_PER_LENGTH
    script = F.coalesce(
        first_matching_name(
            {name: value.rlike(rf"\p{{Is{name}}}") for name in ALPHABETS}
        ),
        F.lit("Latin"),
    )
    fallback_gender = F.when(
        F.pmod(F.xxhash64(hash_with_key("value")), F.lit(2)) == 0, FEMALE
    ).otherwise(MALE)
    surrogate = F.coalesce(
        *(
            F.when(F.col("kind") == kind, generate(value, growth))
            for kind, generate in _SURROGATE_GENERATORS.items()
        )
    )
    return entities_df.withColumns(
        {
            "seed": hash_with_key(hash_with_key("kind", "value", F.lit(str(attempt)))),
            "script": script,
            "gender": F.coalesce(lookup_gender(value), "gender", fallback_gender),
        }
    ).select("kind", "value", "gender", surrogate.alias("surrogate"))


def _random_int(salt: Column | int, upper_bound: Column | int) -> Column:
    """Return a pseudorandom integer in [0, `upper_bound`), determined by the row's seed and `salt`."""
    return F.pmod(F.xxhash64("seed", F.lit(salt)), F.lit(upper_bound)).cast("int")


def _random_char(salt: Column | int, alphabet: Column | str) -> Column:
    return F.substr(
        F.lit(alphabet), _random_int(salt, F.length(F.lit(alphabet))) + 1, F.lit(1)
    )


def _random_word(salt: int, words: Mapping[tuple[str, str], Sequence[str]]) -> Column:
    """Pick a pseudorandom word matching the row's script and gender."""
    word_map = F.create_map(
        *(
            F.lit(part)
            for script_and_gender, options in words.items()
            for part in (" ".join(script_and_gender), options)
        )
    )
    options = word_map[F.concat_ws(" ", "script", "gender")]
    return F.get(options, _random_int(salt, F.size(options)))


def _random_digits(length: Column) -> Column:
    return F.array_join(
        F.transform(
            F.sequence(F.lit(1), length),
            lambda index: _random_char(index, "0123456789"),
        ),
        "",
    )


def _fake_number(value: Column, growth: int) -> Column:
    """Generate a number of the same length plus `growth` digits, with a leading zero only if `value` has one."""
    first_digit = F.when(value.startswith("0"), "0").otherwise(
        _random_char(0, "2345678")
    )
    return F.concat(first_digit, _random_digits(F.length(value) - 1 + growth))


def _fake_card_number(value: Column, growth: int) -> Column:
    """Generate a card number with the same first digit (the industry identifier) and a valid Luhn check digit."""
    payload = F.concat(
        F.left(value, F.lit(1)), _random_digits(F.length(value) - 2 + growth)
    )
    return F.concat(
        payload,
        F.pmod(-luhn_sum(F.concat(payload, F.lit("0"))), F.lit(10)).cast("string"),
    )


def _fake_bank_account(value: Column, growth: int) -> Column:
    """Generate an IBAN with the same country code and letter/digit pattern, and valid check digits."""

    def substitute_char(char: Column, index: Column) -> Column:
        return F.when(char.rlike(r"\d"), _random_char(index, "0123456789")).otherwise(
            _random_char(index, ascii_uppercase)
        )

    country_code = F.left(value, F.lit(2))
    template = F.concat(F.substr(value, F.lit(5)), F.lit("0" * growth))
    account = F.array_join(F.transform(F.split(template, ""), substitute_char), "")
    return F.format_string(
        "%s%02d%s",
        country_code,
        98 - iban_remainder(F.concat(country_code, F.lit("00"), account)),
        account,
    )


def _fake_ipv4_address(value: Column, growth: int) -> Column:
    """Generate an IPv4 address with the same number of digits in each octet.

    As collisions increase `growth`, octets may have any width and eventually exceed 255.
    """

    def generate_octet(original: Column, index: Column) -> Column:
        if growth:
            return _random_int(index, 256 << (growth // 4)).cast("string")
        min_value, range_size = (
            F.get(F.lit(by_width), F.length(original) - 1)
            for by_width in ([1, 10, 100], [9, 90, 155])
        )
        return (min_value + _random_int(index, range_size)).cast("string")

    return F.array_join(F.transform(F.split(value, r"\."), generate_octet), ".")


def _fake_ipv6_address(value: Column, growth: int) -> Column:
    """Generate a public IPv6 address with the same group widths, keeping zero groups so it compresses the same way."""

    def generate_group(original: Column, index: Column) -> Column:
        min_value = F.pow(16, F.length(original) - 1).cast("int")
        replacement = F.when(
            index == 0, 0x2000 + _random_int(index, 0x2000 << growth)
        ).when(original == "0", 0)
        return F.lower(
            F.hex(replacement.otherwise(min_value + _random_int(index, 15 * min_value)))
        )

    return F.array_join(F.transform(F.split(value, ":"), generate_group), ":")


def _fake_email(value: Column, growth: int) -> Column:
    """Generate an email address with the same digit/vowel/consonant pattern, script and top-level domain."""

    def substitute_char(char: Column, index: Column) -> Column:
        replacement = F.when(char.rlike(r"\d"), _random_char(index, "0123456789")).when(
            ~char.rlike(r"\p{L}"), char
        )
        for script, (vowels, consonants) in ALPHABETS.items():
            replacement = replacement.when(
                F.lit(vowels).contains(char), _random_char(index, vowels)
            )
            replacement = replacement.when(
                char.rlike(rf"\p{{Is{script}}}"), _random_char(index, consonants)
            )
        return replacement.otherwise(_random_char(index, "".join(ALPHABETS["Latin"])))

    template = F.concat(F.lit("ba" * growth), F.regexp_replace(value, r"[^.]+$", ""))
    return F.concat(
        F.array_join(F.transform(F.split(template, ""), substitute_char), ""),
        F.substring_index(value, ".", -1),
    )


def _fake_given_name(value: Column, growth: int) -> Column:
    """Pick a known given name of the same script and gender, hyphenating several if `growth` is positive."""
    return F.concat_ws(
        "-", *(_random_word(index, GIVEN_NAMES) for index in range(1 + growth))
    )


def _fake_family_name(value: Column, growth: int) -> Column:
    """Generate a family name from random syllables in the same script and a gender-specific suffix."""
    alphabet_map = F.create_map(
        *(
            F.lit(part)
            for script, letters in ALPHABETS.items()
            for part in (script, list(letters))
        )
    )
    letters = (
        _random_char(index, alphabet_map[F.col("script")][index % 2])
        for index in range(1, 5 + 2 * growth)
    )
    return F.initcap(F.concat(*letters, _random_word(0, FAMILY_ENDINGS)))


_SURROGATE_GENERATORS: dict[str, Callable[[Column, int], Column]] = {
    "email": _fake_email,
    "ip": _fake_ipv4_address,
    "ipv6": _fake_ipv6_address,
    "ssn": _fake_number,
    "phone": _fake_number,
    "card": _fake_card_number,
    "iban": _fake_bank_account,
    "given": _fake_given_name,
    "family": _fake_family_name,
}

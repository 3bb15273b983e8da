"""Test PII pseudonymization. All names, addresses and numbers here are synthetic."""

from __future__ import annotations

import re
from ipaddress import ip_address, ip_network

import pytest
import regex

from logloom.llm import queries
from logloom.llm.names import FEMALE, GIVEN_NAMES, MALE
from logloom.llm.pii import pseudonymize
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    get_final_plan,
    create_test_df,
    sort_rows,
    generate_text,
    get_sample_dir,
    read_sample_rows,
)

PII_FREE_TEXTS = [
    *EDGE_CASE_TEXTS,
    "Version 1.2.3.4.5 of 2024-01-15 costs 1,234.56; order 4111111111111112. The Smith Tower.",
]
PII_FREE_TEXTS += [
    "Part DE00370400440532013000 of series NO12.",
    "face::add(rows[2000::2]) at 2024:01:15 12:30:45",
]

TEXTS = {
    "people": "Mary Smith met Mr. O'Neil. Later Ms. Smith said: Mary is me, not O'Neil or Maryland.",
    "capitals": "Signed: MARY SMITH. Mary Smith is no SMITHSON.",
    "ipv6": "2001:db8::7:a1 2001:0DB8:0000:0000:0000:0000:0007:00A1 2001:db8:7::a1 [2001:db8::]:80",
    "russian": "Ольга Петрова и Иван Петров",
    "email": "Write to jo.e42@mail.example.com, or JO.E42@MAIL.EXAMPLE.COM.",
    "email again": "jo.e42@mail.example.com",
    "phone": "+1 (202) 555-0143 192.0.2.17 202-555-0143 +44 20 7946 0958",
    "card": "4111 1111 1111 1111 is 4111111111111111, not 000-12-3456",
    "iban": "GB82 WEST 1234 5698 7654 32, GB82WEST12345698765432, BE68 5390 0754 7034 100 EUR",
    "long": generate_text("long", 50_000) + " 192.0.2.17",
}


def shape(text):
    return regex.sub(
        r"\p{Ll}", "a", regex.sub(r"\p{Lu}", "A", re.sub(r"\d", "9", text))
    )


def is_valid_card(digits):
    return (
        sum(
            sum(divmod(int(digit) * (1 + position % 2), 10))
            for position, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


@pytest.fixture(scope="module")
def result(spark):
    rows = [
        *enumerate(TEXTS.values()),
        *((100, text) for text in PII_FREE_TEXTS),
        *[(None, TEXTS["email again"])] * 2,
    ]
    return pseudonymize(create_test_df(spark, rows), "key", kinds_column="kinds")


@pytest.fixture(scope="module")
def new(result):
    texts = {row.doc_id: row.text for row in result.collect()}
    return {name: texts[doc_id] for doc_id, name in enumerate(TEXTS)}


def test_name_pseudonyms_preserve_gender_script_and_coreference(new):
    pattern = r"(\S+) (\S+) met Mr\. (\w+)\. Later Ms\. \2 said: \1 is me, not \3 or Maryland\."
    match = re.fullmatch(pattern, new["people"])
    assert match[1] in GIVEN_NAMES["Latin", FEMALE]
    assert len({*match.groups(), "Mary", "Smith", "O'Neil"}) == 6
    female_name, female_surname, _, male_name, male_surname = new["russian"].split()
    assert (
        female_name in GIVEN_NAMES["Cyrillic", FEMALE]
        and male_name in GIVEN_NAMES["Cyrillic", MALE]
    )
    assert regex.fullmatch(
        r"\p{Cyrillic}+а \p{Cyrillic}+[вн]", f"{female_surname} {male_surname}"
    )
    assert set(new["russian"].split()) & set(TEXTS["russian"].split()) == {"и"}


def test_uppercase_name_maps_to_same_pseudonym(new):
    signature, full_name = re.fullmatch(
        r"Signed: (.+)\. (.+) is no SMITHSON\.", new["capitals"]
    ).groups()
    assert (
        signature == full_name.upper()
        and new["people"].startswith(f"{full_name} met")
        and full_name != "Mary Smith"
    )


def test_expanded_and_compressed_ipv6_map_to_same_pseudonym(new):
    compressed, expanded, other, prefix = re.fullmatch(
        r"(\S+) (\S+) (\S+) \[(\S+::)]:80", new["ipv6"]
    ).groups()
    assert (
        expanded == ip_address(compressed).exploded.upper()
        and compressed == ip_address(expanded).compressed
    )
    addresses = set(map(ip_address, (compressed, other, prefix)))
    assert len(addresses) == 3 and len(new["ipv6"]) == len(TEXTS["ipv6"])
    assert all(
        ip in ip_network("2000::/3") and ip not in ip_network("2001:db8::/32")
        for ip in addresses
    )


@pytest.mark.parametrize("name", ["email", "phone", "card", "iban", "long"])
def test_replaces_values_and_preserves_format(new, name):
    assert shape(new[name]) == shape(TEXTS[name])
    assert not re.search(
        r"(?i)jo\.e42|example|0143|192\.0\.2|7946|1111|3456|WEST|7654|5390", new[name]
    )


def test_entity_variants_map_to_same_pseudonym_across_documents(new):
    address = new["email again"]
    assert new["email"] == f"Write to {address}, or {address.upper()}."
    country_code, area_code, local_number, ip, dashed_number, other_country_code, *_ = (
        new["phone"].split()
    )
    assert (country_code, other_country_code, dashed_number) == (
        "+1",
        "+44",
        f"{area_code[1:-1]}-{local_number}",
    )
    assert (
        new["long"] == TEXTS["long"].replace("192.0.2.17", ip)
        and max(map(int, ip.split("."))) < 256
    )
    spaced, compact = re.match("(.*) is (.*),", new["card"]).groups()
    assert spaced.replace(" ", "") == compact and is_valid_card(compact)


def test_ibans_preserve_country_code_and_have_valid_checksum(new):
    spaced, compact, other = (
        part.replace(" ", "")
        for part in new["iban"].removesuffix(" 100 EUR").split(",")
    )
    assert spaced == compact and (compact[:2], other[:2]) == ("GB", "BE")
    for iban in (compact, other):
        assert (
            int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
        )


def test_preserves_edge_case_rows_and_other_columns(result, new):
    rows = result.collect()
    assert sort_rows(
        [row.text, row.kinds] for row in rows if row.doc_id == 100
    ) == sort_rows([text, []] for text in PII_FREE_TEXTS)
    assert [(row.text, row.kinds) for row in rows if row.doc_id is None] == [
        (new["email again"], ["email"])
    ] * 2
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    assert not re.search("Python|Arrow|Pandas", get_final_plan(result))


def test_pseudonyms_are_unique_and_disjoint_from_originals_in_small_value_spaces(spark):
    addresses = [
        f"{a}.{b}.{c}.{d}"
        for a in (1, 2)
        for b in range(1, 10)
        for c in range(1, 10)
        for d in range(1, 10)
    ]
    full_names = [f"{name} Петрова" for name in GIVEN_NAMES["Cyrillic", FEMALE]]
    pseudonyms = [
        row.text
        for row in pseudonymize(
            create_test_df(spark, enumerate(addresses + full_names)), "key"
        ).collect()
    ]
    first_words = {text.split()[0] for text in pseudonyms}
    assert len(first_words) == len(pseudonyms) and not first_words & {
        text.split()[0] for text in addresses + full_names
    }


def test_handles_long_text_containing_only_pii(spark):
    line = "192.0.2.17 kim@example.com Mary Smith\n"
    lines = (
        pseudonymize(create_test_df(spark, [(1, line * 10_000)]), "key")
        .first()
        .text.splitlines()
    )
    assert lines == lines[:1] * 10_000 and not set(lines[0].split()) & set(line.split())


def test_pseudonyms_are_deterministic_per_key(spark, new):
    docs = create_test_df(spark, [(1, TEXTS["email again"])])
    assert (
        pseudonymize(docs, "key").first().text
        == new["email again"]
        != pseudonymize(docs, "other").first().text
    )


def test_empty_input_returns_no_rows(spark):
    assert pseudonymize(create_test_df(spark, []), "key").collect() == []


def test_query_on_sample_data(spark):
    pii_pattern = re.compile(
        r"\S+@\S+\.com|\b\d+\.\d+\.\d+\.\d+\b|\(\d{3}\) \d{3}-\d{4}\b|\b\d{16}\b"
    )
    originals = dict(read_sample_rows("documents", "doc_id", "text"))
    actual = queries.pseudonymized_texts(spark, get_sample_dir()).collect()
    assert sorted(row.doc_id for row in actual) == sorted(originals) and any(
        row.n_replaced for row in actual
    )
    for row in actual:
        matches = pii_pattern.findall(originals[row.doc_id])
        invalid_cards = [
            value for value in matches if value.isdigit() and not is_valid_card(value)
        ]
        assert [value for value in matches if value in row.text] == invalid_cards
        assert row.n_replaced == len(matches) - len(invalid_cards)
        assert pii_pattern.split(row.text) == pii_pattern.split(originals[row.doc_id])

"""Generate synthetic test data: random JSON in every valid syntax variant, and corrupted copies of it."""

from __future__ import annotations

import json

KEYS = [
    "a",
    "b",
    "c",
    "A",
    "a.b",
    "é",
    "",
    'q"',
    "labels",
    "resource",
    "project_id",
    "_seal",
    "items",
    "x:{",
]
STRINGS = [
    "",
    "p1",
    "}",
    "{",
    '"project_id"',
    "project_id",
    "\\",
    '":1,"',
    "2.0}",
    "-5,",
    "é🚧",
    "\n",
    "$1",
    "[1]",
]
NUMBERS = [
    *(
        "0",
        "-0",
        "7",
        "-12",
        "2.0",
        "-0.00",
        "1.50",
        "1e2",
        "2E-3",
        "1.25e+10",
        "1e400",
    ),
    *(
        "9223372036854775807",
        "9223372036854775808",
        "-9223372036854775808",
        "-9223372036854775809",
    ),
    *(
        "1741000000000000000",
        "340282366920938463463374607431768211456",
        "0.12345678901234567890123456789012345678901",
    ),
]
CORRUPTION_TOKENS = [
    *"{}[]\",:\\-+.eE01 \n\t\x00'",
    "null",
    "NaN",
    "\\u12",
    '],"items":[',
    "\ufeff",
]


def serialize_string(rng, text):
    if text and text.isascii() and text[0].isalpha() and rng.random() < 0.02:
        return f'"\\u{ord(text[0]):04x}' + json.dumps(text[1:])[1:]
    return json.dumps(text, ensure_ascii=rng.random() < 0.5)


def serialize_object(rng, pairs):
    """Build a JSON object from (key, serialized value) pairs with random whitespace. Duplicate keys are allowed."""
    whitespace = rng.choice(["", "", "", " ", "\r\n\t"])
    members = (
        f"{whitespace}{serialize_string(rng, key)}{rng.choice(['', whitespace])}:{whitespace}{value}"
        for key, value in pairs
    )
    return "{" + ",".join(members) + whitespace + "}"


def generate_pairs(rng, depth, keys=KEYS):
    return [
        (rng.choice(keys), value(rng, depth - 1, keys)) for _ in range(rng.randrange(4))
    ]


def value(rng, depth, keys=KEYS):
    value_type = rng.choice(
        ["string", "string", "number", "word"]
        + ["object", "object", "array"] * (depth > 0)
    )
    if value_type == "object":
        return serialize_object(rng, generate_pairs(rng, depth, keys))
    if value_type == "array":
        separator = rng.choice([",", " , "])
        return (
            "["
            + separator.join(
                value(rng, depth - 1, keys) for _ in range(rng.randrange(3))
            )
            + "]"
        )
    if value_type == "string":
        return serialize_string(rng, rng.choice(STRINGS))
    return rng.choice(NUMBERS if value_type == "number" else ["true", "false", "null"])


def record(rng, depth=3, keys=KEYS):
    return serialize_object(rng, generate_pairs(rng, depth, keys))


def generate_log_record(rng):
    """Generate a record containing `resource.labels.project_id`, with random sibling fields at each nesting level."""
    text = '"p1"'
    for key, depth in (
        ("project_id", rng.choice([1, 1, 2])),
        ("labels", 2),
        ("resource", 3),
    ):
        text = serialize_object(
            rng,
            [
                *generate_pairs(rng, depth)[:1],
                (key, text),
                *generate_pairs(rng, depth)[:1],
            ],
        )
    return text


def corrupt_text(rng, text):
    """Apply one random edit to the text, which usually but not always makes it invalid JSON."""
    position = rng.randrange(len(text) + 1)
    return (
        text[:position]
        + rng.choice(["", *CORRUPTION_TOKENS])
        + text[position + rng.randrange(2) :]
    )

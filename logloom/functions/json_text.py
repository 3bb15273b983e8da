"""Expressions on JSON text: strict parsing, shape normalization and partial updates."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType, VariantType

from logloom.functions.records import let, object_members, merged, with_members

# Spark copies and serializes a VARIANT recursively, and its parser rejects longer keys regardless of the options.
# Records that exceed these limits are still parsed; see `encode_for_variant`.
VARIANT_LEVELS, _LONGEST_KEY = 700, 50_000

_UNLIMITED = str(2**31 - 1)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    # Records are wrapped in an array for parsing, which adds one level.
    "maxNestingDepth": str(VARIANT_LEVELS + 1),
    "maxNumLen": _UNLIMITED,
    "maxStringLen": _UNLIMITED,
}
_UNLIMITED_DEPTH_OPTIONS = {"maxNestingDepth": _UNLIMITED}

# Printable ASCII except the quote and backslash. Java matches a list of characters faster than ranges or a negation.
_UNESCAPED_ASCII = (
    "(?>["
    + re.escape(
        "".join(chr(code) for code in range(0x20, 0x7F) if chr(code) not in '"\\')
    )
    + "]*)"
)

# Standard JSON tokens. An integer that matches _SMALL_INTEGER is guaranteed to fit in 64 bits.
_STRING_BODY = rf'{_UNESCAPED_ASCII}(?:(?!")(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{{4}})|[^\x00-\x7e]++){_UNESCAPED_ASCII})*+'
STRING_PATTERN = f'"{_STRING_BODY}"'
_KEY = rf'(?<!:)"{_STRING_BODY}"\s*+:'
_VALUE_END = r"(?=[\s,\]}])"
_SMALL_INTEGER = rf"-?(?:0|[1-8]\d{{0,18}}|9\d{{0,17}}){_VALUE_END}"
_LARGE_INTEGER = rf"-?(?:9\d{{18}}|\d{{20,}}){_VALUE_END}"
_FLOAT = (
    rf"-?(?:0|[1-9]\d*+)(?=(?<point>[.eE]))(?:\.\d++)?(?:[eE][+-]?\d++)?{_VALUE_END}"
)
_OBJECT_OF_STRINGS = (
    rf'\A\{{(?:\s*+"{_STRING_BODY}"\s*+:\s*+"{_STRING_BODY}"\s*+[,}}])++\z'
)

# Each match starts where the previous one ended, so string contents are never mistaken for a token.
_UP_TO_VALUE = rf'\G(?<kept>(?:[^"\d-]++|{_KEY}|{_LARGE_INTEGER})*+)(?:(?<quote>"){_STRING_BODY}"|{_SMALL_INTEGER}|{_FLOAT})'
_UP_TO_NUMBER = rf'\G((?:[^"\d-]++|"{_STRING_BODY}")*+)([\d.eE+-]++)'
_UP_TO_KEY = rf'\G(?:[^"]++|"{_STRING_BODY}"(?!\s*+:))*+("{_STRING_BODY}"\s*+:)'
_UP_TO_BRACKET = rf'\G(?:[^"\[\]{{}}]++|"{_STRING_BODY}")*+[\[\]{{}}]'

# Only small integers are guaranteed to round-trip through a VARIANT exactly as written.
_LOSSY_NUMBER = r"[:,\[]\s*+(?:-0|-?\d{19,}+|-?\d++[.eE][\d.eE+-]*+)\s*+[,\]}]"


def decode_utf8(data: Column | str) -> Column:
    """Decode a binary or string column as UTF-8, returning null for invalid input."""
    return F.try_validate_utf8(
        (F.col(data) if isinstance(data, str) else data).cast("string")
    )


def parse_record(text: Column) -> Column:
    """Parse text containing exactly one standard JSON object into a VARIANT; return null for anything else.

    Spark stops parsing after the first JSON value. Parsing `[text,sentinel]` forces it to consume all input,
    and the sentinel is a hash of the text, so the text cannot forge it. Rejected text that is large enough
    to have hit a parser limit is validated again without limits.
    """
    sentinel = F.xxhash64(text)
    wrapped = F.concat(
        F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]")
    )

    def extract_single_object(items: Column) -> Column:
        sentinel_matches = (F.size(items) == 2) & (
            F.get(items, 1).try_cast("bigint") == sentinel
        )
        return F.when(
            sentinel_matches & F.ltrim(text, F.lit(" \t\r\n")).startswith("{"),
            F.get(items, 0),
        )

    large_but_valid = (
        F.octet_length(text) > 2 * VARIANT_LEVELS
    ) & parse_projected_record(text, ()).isNotNull()
    oversized_record = F.when(
        large_but_valid, _parse_variant(encode_for_variant(text, number_marker(text)))
    )
    return F.coalesce(
        let(
            F.from_json(wrapped, "array<variant>", _STRICT_JSON_OPTIONS),
            extract_single_object,
        ),
        oversized_record,
    )


def parse_struct(valid_json: Column, spark_schema: StructType) -> Column:
    """Parse a JSON object that passes `is_within_length_limit` and needs no conversion to match `spark_schema`.

    The object is wrapped in an array so that no field name is reserved.
    """
    wrapped = F.concat(F.lit("["), valid_json, F.lit("]"))
    return F.from_json(
        wrapped, ArrayType(spark_schema), {**_STRICT_JSON_OPTIONS, "mode": "FAILFAST"}
    )[0]


def is_within_length_limit(text: Column) -> Column:
    """Check whether the text is short enough that no key or value can exceed the parser's limits."""
    return F.octet_length(text) <= _LONGEST_KEY


def parse_projected_record(text: Column, paths: Sequence[str]) -> Column:
    """Like `parse_record`, but the VARIANT may omit everything outside the dotted `paths`.

    The whole text is still validated; not materializing the other values halves the cost. Falls back
    to a full parse if the projected parse fails, for example on an array where a path expects an
    object.
    """
    if not paths:
        return F.to_variant_object(_parse_paths(text, (), without_limits=True))
    return F.coalesce(
        F.to_variant_object(_parse_paths(text, paths)), parse_record(text)
    )


def _parse_paths(
    text: Column, paths: Iterable[str], without_limits: bool = False
) -> Column:
    """Parse the values at `paths` into a struct; null if the text is not a single object or its structure differs."""
    sentinel = F.hex(F.xxhash64(text))
    sentinel_json = F.concat(F.lit('{"_seal":"'), sentinel, F.lit('"}'))
    payload, options = (
        (_shorten_long_keys(text, text), _UNLIMITED_DEPTH_OPTIONS)
        if without_limits
        else (text, {})
    )
    wrapped = F.concat(
        F.lit('{"items":['),
        sentinel_json,
        F.lit(","),
        payload,
        F.lit(","),
        sentinel_json,
        F.lit("]}"),
    )
    item_schema = _build_projection_schema([path.split(".") for path in paths]).add(
        "_seal", "string"
    )
    wrapper_schema = (
        StructType().add("items", ArrayType(item_schema)).add("trouble", "string")
    )

    def extract_record(parsed: Column) -> Column:
        first, record, last = (F.get(parsed.items, index) for index in range(3))
        sentinels_match = (
            (F.size(parsed.items) == 3)
            & (first["_seal"] == sentinel)
            & (last["_seal"] == sentinel)
        )
        is_valid = parsed.trouble.isNull() & sentinels_match & record.isNotNull()
        return F.when(is_valid, record)

    options = {
        **_STRICT_JSON_OPTIONS,
        **options,
        "columnNameOfCorruptRecord": "trouble",
    }
    return let(F.from_json(wrapped, wrapper_schema, options), extract_record)


def normalize_to_shape(text: Column) -> Column:
    """Replace every string value with "11", every integer with 11 and every other number with 1.1 or 1e1.

    The resulting shape has the record's keys, types and modes, and parses if and only if the record does.
    Integers that may overflow 64 bits are left unchanged, since their type depends on their value.
    """
    # Groups 1 to 3 are `kept`, `quote` and `point`. Referencing them by number avoids a name lookup per value.
    return F.regexp_replace(text, _UP_TO_VALUE, r"$1$2\1$3\1$2")


def merge_object_in_place(text: Column, key: str, updates: Column) -> Column:
    """Merge the string map `updates` into the JSON object containing `key`, which the record must have.

    The object is located by text search, and all bytes outside it are preserved. The result is null
    when the search is unreliable: the key appears twice or might be written with escapes, or the
    object contains a brace or a non-string value. It is also null if the object or the top level has
    duplicate keys, which should not reach downstream readers that might use the first value.
    """
    quoted_key = f'"{key}"'

    def merge_enclosing_object(parts: Column) -> Column:
        before_key = F.substring_index(parts[0], "{", -1)
        after_key = F.substring_index(parts[1], "}", 1)
        start = F.octet_length(parts[0]) - F.octet_length(before_key)

        def replace_object(old_json: Column) -> Column:
            parsed = F.from_json(old_json, "map<string,string>")
            new_json = let(
                parsed,
                lambda base: F.when(
                    _all_distinct(F.map_keys(base)), F.to_json(merged(base, updates))
                ),
            )
            spliced = F.overlay(
                text.cast("binary"),
                new_json.cast("binary"),
                start,
                F.octet_length(old_json),
            )
            return F.when(old_json.rlike(_OBJECT_OF_STRINGS), spliced.cast("string"))

        object_json = F.concat(
            F.lit("{"), before_key, F.lit(quoted_key), after_key, F.lit("}")
        )
        return F.when(F.size(parts) == 2, let(object_json, replace_object))

    has_escaped_ascii = text.contains("\\u00") & text.rlike(r"\\u00[0-7]")
    is_safe_to_edit = ~has_escaped_ascii & let(F.json_object_keys(text), _all_distinct)
    return F.when(
        is_safe_to_edit,
        let(F.split(text, re.escape(quoted_key)), merge_enclosing_object),
    )


def transform_json(text: Column, transform_fn: Callable[[Column], Column]) -> Column:
    """Parse a record as a VARIANT, apply `transform_fn` and serialize the result back to JSON.

    A VARIANT rounds very long numbers and writes 2.0 as 2, so numbers pass through it as marker-prefixed strings.
    """
    marker = number_marker(text)
    result = unquote_marked_values(
        F.to_json(
            let(
                _parse_variant(
                    _quote_numbers(encode_for_variant(text, marker), marker)
                ),
                transform_fn,
            )
        ),
        marker,
    )
    return F.aggregate(
        _find_long_keys(text),
        result,
        lambda acc, key: F.replace(acc, _shorten_key(key), key),
    )


def has_lossy_numbers(text: Column) -> Column:
    """Check whether a VARIANT might round or reformat a number in the text, such as 2.0 as 2."""
    return text.rlike(_LOSSY_NUMBER)


def with_numbers_as_text(
    record: Column, text: Column, marker: Column | str = ""
) -> Column:
    """Return `record`, or reparse `text` with numbers as `marker`-prefixed strings if it `has_lossy_numbers`."""
    quoted = _quote_numbers(encode_for_variant(text, F.lit(marker)), F.lit(marker))
    return F.when(has_lossy_numbers(text), _parse_variant(quoted)).otherwise(record)


def number_marker(text: Column) -> Column:
    """Return a prefix derived from the text's hash, so that it does not collide with any string in the text."""
    return F.concat(F.hex(F.xxhash64(text)), F.lit("#"))


def encode_for_variant(valid_json: Column, marker: Column) -> Column:
    """Encode valid JSON text to fit the VARIANT key length and nesting limits.

    An oversized key is replaced by its prefix and a digest. An object or array nested too deeply becomes a string: the
    `marker`, a `#` and its hex-encoded text.
    """
    may_exceed_depth = F.regexp_count(valid_json, F.lit(r"[\[{]")) > VARIANT_LEVELS
    return _shorten_long_keys(
        valid_json,
        F.when(may_exceed_depth, _quote_deep_values(valid_json, marker)).otherwise(
            valid_json
        ),
    )


def unquote_marked_values(text: Column, marker: Column) -> Column:
    """Restore marker-prefixed strings in JSON text to the original numbers and deeply nested values."""

    def decode_part(part: Column, index: Column) -> Column:
        hex_and_rest = F.split(part, '"', 2)
        return F.when(index == 0, part).otherwise(
            F.concat(F.unhex(hex_and_rest[0]).cast("string"), hex_and_rest[1])
        )

    parts = F.transform(
        F.split(text, F.concat(F.lit('"'), marker, F.lit("#"))), decode_part
    )
    return F.regexp_replace(
        F.array_join(parts, ""),
        F.concat(F.lit('"'), marker, F.lit('([^"]*)"')),
        F.lit("$1"),
    )


def set_top_level_fields(text: Column, updates: Mapping[str, Column]) -> Column:
    """Set top-level fields in a record's JSON text to strings or nulls. If all are new, they are simply prepended."""
    update_map = F.create_map(
        *[part for key, value in updates.items() for part in (F.lit(key), value)]
    )
    prepended = F.concat(
        F.rtrim(F.to_json(update_map), F.lit("}")),
        F.lit(","),
        F.substr(text, F.instr(text, "{") + 1),
    )
    can_prepend = text.contains('"') & let(
        F.concat(F.json_object_keys(text), F.map_keys(update_map)), _all_distinct
    )
    return F.when(can_prepend, prepended).otherwise(
        transform_json(
            text, lambda record: with_members(object_members(record), updates)
        )
    )


def to_single_line(text: Column) -> Column:
    """Replace line breaks with spaces. This is safe because a raw line break in valid JSON can only be whitespace."""
    return F.replace(F.replace(text, F.lit("\n"), F.lit(" ")), F.lit("\r"), F.lit(" "))


def _all_distinct(keys: Column) -> Column:
    return F.size(F.array_distinct(keys)) == F.size(keys)


def _parse_variant(valid_json: Column) -> Column:
    """Parse JSON as a VARIANT, wrapped in an array because parser options apply only to a nested VARIANT."""
    return F.from_json(
        F.concat(F.lit("["), valid_json, F.lit("]")),
        "array<variant>",
        _STRICT_JSON_OPTIONS,
    )[0]


def _quote_deep_values(text: Column, marker: Column) -> Column:
    """Replace objects and arrays beyond the nesting limit with marker-prefixed hex strings.

    Scans bracket by bracket with a state array of the depth, the byte offset and the split offsets.
    """

    def scan_bracket(state: Column, token: Column) -> Column:
        is_opening = token.rlike(r"[\[{]\z").cast("int")
        depth = state[0] + 2 * is_opening - 1
        end = state[1] + F.octet_length(token)
        split_offsets = F.array_repeat(
            end - is_opening, (depth - is_opening == VARIANT_LEVELS).cast("int")
        )
        return F.concat(
            F.array(depth, end), F.slice(state, 3, F.size(state)), split_offsets
        )

    def join_segments(state: Column) -> Column:
        def encode_segment(start: Column, index: Column) -> Column:
            end = F.coalesce(F.get(state, index + 3), F.octet_length(text))
            segment = F.substr(text.cast("binary"), start + 1, end - start)
            quoted = F.concat(
                F.lit('"'), marker, F.lit("#"), F.hex(segment), F.lit('"')
            )
            return F.when(index % 2 == 0, segment.cast("string")).otherwise(quoted)

        return F.array_join(
            F.transform(F.slice(state, 3, F.size(state)), encode_segment), ""
        )

    return F.aggregate(
        F.regexp_extract_all(text, F.lit(_UP_TO_BRACKET), 0),
        F.lit([0, 0, 0]),
        scan_bracket,
        join_segments,
    )


def _shorten_long_keys(source: Column, text: Column) -> Column:
    """Find the oversized keys in `source` and replace them in `text` with shortened placeholders."""
    return F.aggregate(
        _find_long_keys(source),
        text,
        lambda acc, key: F.replace(acc, key, _shorten_key(key)),
    )


def _quote_numbers(text: Column, marker: Column) -> Column:
    return F.regexp_replace(
        text, F.lit(_UP_TO_NUMBER), F.concat(F.lit('$1"'), marker, F.lit('$2"'))
    )


def _find_long_keys(text: Column) -> Column:
    """Return the keys that exceed the length limit, each with its quotes and colon."""
    keys = F.when(
        F.octet_length(text) > _LONGEST_KEY,
        F.regexp_extract_all(text, F.lit(_UP_TO_KEY)),
    )
    return F.filter(
        keys.otherwise(F.array()), lambda key: F.octet_length(key) > _LONGEST_KEY
    )


def _shorten_key(key: Column) -> Column:
    prefix = F.regexp_extract(key, r'^"[^"\\]{0,64}', 0)
    return F.concat(
        prefix, F.lit("..."), F.sha2(F.rtrim(key, F.lit(": \t\r\n")), 256), F.lit('":')
    )


def _build_projection_schema(paths: list[list[str]]) -> StructType:
    subpaths_by_key = defaultdict(list)
    for key, *subpath in paths:
        subpaths_by_key[key].append(subpath)
    struct = StructType()
    for key, subpaths in subpaths_by_key.items():
        struct.add(
            key, _build_projection_schema(subpaths) if all(subpaths) else VariantType()
        )
    return struct

"""Build a trigram inverted index and translate regular expressions into Boolean queries against it.

Follows Cox, "Regular Expression Matching with a Trigram Index". Trigrams are lowercase printable ASCII. Posting lists
are stored as bitmaps of 64 consecutive ids, so they can be intersected with a bitwise AND.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Subexpressions that match more strings than this are not expanded into literals.
_MAX_EXPANSIONS = 32
# Java parses nested character classes, `&&` and `\v` differently from the Python parser used here.
_JAVA_ONLY_SYNTAX = re.compile(r"\[[^]]*\[|&&|\\v")


@dataclass(frozen=True)
class TrigramQuery:
    """A Boolean query that combines `terms` with AND if `all` is set, else with OR. Terms are trigrams or subqueries."""

    all: bool
    terms: frozenset[str | TrigramQuery]

    def trigrams(self) -> set[str]:
        return {
            trigram
            for term in self.terms
            for trigram in ([term] if isinstance(term, str) else term.trigrams())
        }


MATCH_ALL = TrigramQuery(True, frozenset())


def required_trigrams(pattern: str) -> TrigramQuery:
    """Return a query satisfied by every text matching `pattern`, or `MATCH_ALL` if no required trigram is known."""
    try:
        return (
            MATCH_ALL
            if _JAVA_ONLY_SYNTAX.search(pattern)
            else _sequence_query(syntax.parse(pattern))
        )
    except re.error:
        return MATCH_ALL


def build_index(
    docs: DataFrame, vocabulary: Collection[str] | None = None
) -> DataFrame:
    """Build postings (`trigram`, `bucket`, `bits`) for `docs` (`id`, `text`); bit i represents id `64 * bucket + i`.

    By default all trigrams are indexed, which supports any query. If the queries are known in advance, pass their
    trigrams as `vocabulary` to index only those.
    """
    trigram_pattern = (
        "[ -~]{3}" if vocabulary is None else _build_trigram_regex(sorted(vocabulary))
    )
    trigrams = F.array_distinct(
        F.regexp_extract_all("text", F.lit(f"(?i)(?=({trigram_pattern}))"), 1)
    )
    return (
        docs.select("id", F.explode_outer(trigrams).alias("trigram"))
        .filter(F.col("trigram").isNotNull())
        .groupBy(F.lower("trigram").alias("trigram"), bucket_of("id").alias("bucket"))
        .agg(F.bit_or(_bit_mask("id")).alias("bits"))
    )


def search(index_df: DataFrame, queries: Sequence[TrigramQuery]) -> DataFrame:
    """Return `bucket` and `bitmaps` (one per query) for each bucket with a match. No query may be `MATCH_ALL`."""

    def build_bitmap(term: str | TrigramQuery) -> Column:
        if isinstance(term, str):
            return F.coalesce(F.try_element_at("postings", F.lit(term)), F.lit(0))
        bitmaps = map(build_bitmap, term.terms)
        return reduce(
            lambda left, right: (
                left.bitwiseAND(right) if term.all else left.bitwiseOR(right)
            ),
            bitmaps,
        )

    return (
        index_df.filter(
            F.col("trigram").isin(
                sorted({trigram for query in queries for trigram in query.trigrams()})
            )
        )
        .groupBy("bucket")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("trigram", "bits"))).alias(
                "postings"
            )
        )
        .select("bucket", F.array(*map(build_bitmap, queries)).alias("bitmaps"))
        .filter(F.exists("bitmaps", lambda bits: bits != 0))
    )


def bucket_of(doc_id: Column | str) -> Column:
    return F.shiftright(doc_id, 6)


def is_in_bitmap(doc_id: Column | str, bitmap: Column) -> Column:
    """Check whether the bit for `doc_id` is set in its bucket's bitmap."""
    return bitmap.bitwiseAND(_bit_mask(doc_id)) != 0


def _bit_mask(doc_id: Column | str) -> Column:
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(doc_id, F.lit(64)).cast("int")
    )


def _build_trigram_regex(trigrams: Sequence[str]) -> str:
    """Build a regex that matches any of `trigrams`, which must be sorted.

    A lookahead with one character class per position rejects most offsets before any alternative is tried.
    """
    if not trigrams:
        return "(?!)"
    char_classes = "".join(
        f"[{re.escape(''.join(sorted(set(chars))))}]" for chars in zip(*trigrams)
    )
    branches = (
        f"{re.escape(first_char)}(?:{'|'.join(re.escape(trigram[1:]) for trigram in group)})"
        for first_char, group in groupby(trigrams, key=lambda trigram: trigram[0])
    )
    return f"(?={char_classes})(?:{'|'.join(branches)})"


def _all_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    return TrigramQuery(
        True,
        frozenset(
            term
            for query in queries
            for term in (query.terms if query.all else [query])
        ),
    )


def _any_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    """Combine queries with OR, dropping alternatives that are subsumed by a less restrictive one."""
    alternatives = {_all_of([query]) for query in queries}
    minimal_queries = [
        query
        for query in alternatives
        if not any(other.terms < query.terms for other in alternatives)
    ]
    return (
        minimal_queries[0]
        if len(minimal_queries) == 1
        else TrigramQuery(False, frozenset(minimal_queries))
    )


def _literals_query(literals: set[str]) -> TrigramQuery:
    return _any_of(
        TrigramQuery(True, frozenset(text[i : i + 3] for i in range(len(text) - 2)))
        for text in literals
    )


def _sequence_query(items: Iterable[tuple]) -> TrigramQuery:
    """Expand runs of regex items into literals, up to `_MAX_EXPANSIONS` per run, and AND their trigram queries."""
    subqueries, literals = [], {""}
    for item in items:
        expansions = _expand_item(*item)
        if extended_literals := _product(literals, expansions):
            literals = extended_literals
        else:
            subqueries += [
                _literals_query(literals),
                MATCH_ALL if expansions else _inner_query(*item),
            ]
            literals = expansions or {""}
    return _all_of([*subqueries, _literals_query(literals)])


def _inner_query(operator: object, argument: tuple) -> TrigramQuery:
    match operator:
        case syntax.SUBPATTERN:
            return _sequence_query(argument[-1])
        case syntax.BRANCH:
            return _any_of(map(_sequence_query, argument[1]))
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            return _sequence_query(list(argument[2]) * min(argument[0], 3))
    return MATCH_ALL


def _expand_item(operator: object, argument: object) -> set[str] | None:
    """Return all strings a regex item matches, lowercased, or None if there are too many or any isn't printable ASCII."""
    match operator:
        case syntax.LITERAL:
            return _expand_item(syntax.RANGE, (argument, argument))
        case syntax.RANGE if ord(" ") <= argument[0] and argument[1] <= ord("~"):
            return _union(
                {chr(code).lower()} for code in range(argument[0], argument[1] + 1)
            )
        case syntax.IN:
            return _union(_expand_item(*member) for member in argument)
        case syntax.BRANCH:
            return _union(map(_expand_sequence, argument[1]))
        case syntax.SUBPATTERN:
            return _expand_sequence(argument[-1])
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT if (
            argument[1] <= _MAX_EXPANSIONS
        ):
            min_repeats, max_repeats, body = argument
            return _union(
                _expand_sequence(list(body) * count)
                for count in range(min_repeats, max_repeats + 1)
            )
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return {""}
    return None


def _expand_sequence(items: Iterable[tuple]) -> set[str] | None:
    return reduce(_product, (_expand_item(*item) for item in items), {""})


def _product(heads: set[str] | None, tails: set[str] | None) -> set[str] | None:
    return (
        _union({head + tail} for head in heads for tail in tails)
        if heads and tails
        else None
    )


def _union(alternatives: Iterable[set[str] | None]) -> set[str] | None:
    expansions = set()
    for alternative in alternatives:
        if (
            alternative is None
            or len(expansions := expansions | alternative) > _MAX_EXPANSIONS
        ):
            return None
    return expansions

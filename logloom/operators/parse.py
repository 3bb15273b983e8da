"""Strictly parse message bytes into records without failing the job on malformed messages."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions.json_text import (
    parse_record,
    parse_projected_record,
    decode_utf8,
    set_top_level_fields,
)
from logloom.functions.records import once
from logloom.session import configure

BAD_UTF8, BAD_JSON = "bad_utf8", "bad_json"
UNREADABLE_REASONS = (BAD_UTF8, BAD_JSON)


def parse_records(
    df: DataFrame, column: str = "data", paths: Sequence[str] | None = None
) -> DataFrame:
    """Add `record` (VARIANT), its `json` text and a failure `reason` to a batch or stream.

    A value of `column` is parseable if it is valid UTF-8 containing exactly one standard JSON object.
    Otherwise `record` and `json` are null and `reason` is `bad_utf8` or `bad_json`.

    Callers that need only some fields should pass their dotted `paths`, which makes parsing twice as
    fast. `json` always contains the full text.
    """
    configure(df.sparkSession)
    json_text = F.col("json")
    is_parsed = F.col("record").isNotNull()
    reason = F.when(json_text.isNull() & F.col(column).isNotNull(), BAD_UTF8).when(
        ~is_parsed, BAD_JSON
    )
    return (
        df.withColumn("json", decode_utf8(column))
        .withColumn(
            "record", once(_parse_json_expr(None if paths is None else tuple(paths)))
        )
        .withColumns({"json": F.when(is_parsed, json_text), "reason": reason})
    )


def parse_valid_records(
    df: DataFrame, column: str = "data", paths: Sequence[str] | None = None
) -> DataFrame:
    """Apply `parse_records` and drop malformed rows."""
    return parse_records(df, column, paths).filter(F.col("record").isNotNull())


def promote_attributes(
    parsed_df: DataFrame, attribute_names: Sequence[str]
) -> DataFrame:
    """Copy message attributes into `json` as top-level fields `attribute_<name>`, null if absent."""
    if not attribute_names:
        return parsed_df
    fields = {
        f"attribute_{name}": F.col("attributes")[name] for name in attribute_names
    }
    return with_json(parsed_df, set_top_level_fields(F.col("json"), fields))


def with_json(parsed_df: DataFrame, json_text: Column) -> DataFrame:
    """Replace the `json` of rows with no failure `reason`, and drop the now stale `record`."""
    return (
        parsed_df.withColumn("json", once(F.when(F.col("reason").isNull(), json_text)))
        .withColumn(
            "reason", F.coalesce("reason", F.when(F.col("json").isNull(), BAD_JSON))
        )
        .drop("record")
    )


def with_record(rewritten_df: DataFrame, unless: str | None = None) -> DataFrame:
    """Parse the rewritten `json` into a full `record`, leaving it null where the column named by `unless` is true."""
    should_parse = F.lit(True) if unless is None else ~F.col(unless)
    parsed_df = rewritten_df.withColumn(
        "record", once(F.when(should_parse, _parse_json_expr(None)))
    )
    return parsed_df.withColumn(
        "reason",
        F.coalesce("reason", F.when(should_parse & F.col("record").isNull(), BAD_JSON)),
    )


@cache
def _parse_json_expr(paths: tuple[str, ...] | None) -> Column:
    """Build the parse expression. Cached because this takes hundreds of JVM calls and every micro-batch needs it."""
    json_text = F.col("json")
    return (
        parse_record(json_text)
        if paths is None
        else parse_projected_record(json_text, paths)
    )

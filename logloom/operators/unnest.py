"""Flatten records of any depth into one row per value, entirely in the JVM.

The top levels are exploded by a chain of generators, which Spark compiles into one loop that does not rebuild the
values. The few remaining containers fall back to the slower `extract_json_values`, which has no depth limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions.flatten import UNLISTED, extract_json_values
from logloom.functions.records import as_string, container_type
from logloom.functions.values import child_path_sql
from logloom.operators.parse import parse_valid_records

# Each object or array counts as one nesting level. This setting does not affect the result.
COMPILED_LEVELS = 6


def explode_field_values(
    df: DataFrame, column: str = "data", compiled_levels: int = COMPILED_LEVELS
) -> DataFrame:
    """Explode parseable records to one row per non-null value or array element, with its `path`.

    `text` holds the value if it is a string, and is null otherwise.
    """
    passthrough_columns = df.drop("path").columns
    value = F.col("value")
    values_df = parse_valid_records(df, column).selectExpr(
        *passthrough_columns,
        "string(NULL) AS path",
        "record AS value",
        f"{UNLISTED} AS nesting",
        "array() AS opened",
    )
    for _ in range(compiled_levels):
        values_df = _explode_one_level(values_df, passthrough_columns)

    # Emit the row's own path first, followed by the paths of its exploded ancestors.
    values_df = values_df.select(
        *passthrough_columns,
        value,
        "nesting",
        F.posexplode(F.concat(F.array("path"), "opened")),
    )
    is_own_path = F.col("pos") == 0
    is_container = container_type(value).isNotNull()
    values_df = values_df.filter(
        ~is_own_path
        | is_container
        | ((F.col("nesting") < UNLISTED) & _is_present(value))
    ).withColumns(
        {
            "path": F.col("col"),
            "text": F.when(is_own_path, as_string(value)),
            "value": F.when(is_own_path & is_container, value),
        }
    )

    descendants = extract_json_values(
        value, F.to_json(value), F.col("path"), F.col("nesting")
    )
    descendant = F.col("deep")
    return (
        values_df.withColumn(
            "deep", F.explode_outer(F.when(value.isNotNull(), descendants))
        )
        .filter(value.isNull() | _is_present(descendant.value))
        .withColumns(
            {
                "path": F.coalesce(descendant.path, "path"),
                "text": F.coalesce("text", as_string(descendant.value)),
            }
        )
        .select(*passthrough_columns, "path", "text")
    )


def _explode_one_level(
    values_df: DataFrame, passthrough_columns: list[str]
) -> DataFrame:
    """Replace each non-empty container with its children. The first child inherits the ancestor paths in `opened`."""
    children_df = values_df.sparkSession.tvf.variant_explode_outer(
        F.col("parent").outer()
    )
    emit_parent_condition = f"nesting < {UNLISTED} AND (key IS NOT NULL OR nesting > 0)"
    return (
        values_df.withColumnRenamed("value", "parent")
        .lateralJoin(children_df)
        .selectExpr(
            *passthrough_columns,
            f"IF(key IS NULL, path, {child_path_sql('path', 'key')}) AS path",
            "coalesce(value, parent) AS value",
            "IF(key IS NULL, nesting + int(pos IS NOT NULL), 0) AS nesting",
            f"IF(pos > 0, array(), IF(pos = 0 AND {emit_parent_condition}, opened || array(path), opened)) AS opened",
        )
    )


def _is_present(value: Column) -> Column:
    return value.isNotNull() & ~F.is_variant_null(value)

"""Structured log sinks: gzipped JSON Lines, where each line holds a full record and its message envelope."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from logloom.folders import Folder, encode_partition_value
from logloom.frames import create_local_df, to_struct_type, union_all
from logloom.functions.json_text import to_single_line
from logloom.functions.times import TIMESTAMP_FORMAT_OPTIONS, utc_day
from logloom.sinks.tables import Batch, ConcurrentRewriteError, Table

# `project_id` is the join key before enrichment; `update_id` and `labelled_at` identify the label update used, if any.
LOG_COLUMNS = """
    message_id bigint, publish_time timestamp, ordering_key string,
    project_id string, update_id bigint, labelled_at timestamp, record string, day date
"""

_RECORD_KEY = '"record":'

# The fastest level compresses audit logs sixfold, and costs no more than the write I/O it saves.
_COMPRESSION_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def to_json_line(envelope_columns: list[str]) -> Column:
    """Build one log line. The record is already JSON, so it is spliced in instead of being serialised again."""
    template = F.to_json(
        F.struct(*envelope_columns, F.lit(0).alias("record")), TIMESTAMP_FORMAT_OPTIONS
    )
    return F.concat(
        F.left(template, F.length(template) - len("0}")),
        to_single_line(F.col("record")),
        F.lit("}"),
    )


def read_lines(
    spark: SparkSession,
    paths: list[str],
    base_path: str,
    schema: StructType,
    partition_columns: list[str],
) -> DataFrame:
    """Read lines built by `to_json_line`, parsing only the envelope. `partition_columns` are taken from the path."""
    text_schema = StructType(
        [
            StructField("value", StringType()),
            *(schema[name] for name in partition_columns),
        ]
    )
    if any(Folder(spark, path).names(f"{partition_columns[-1]}=") for path in paths):
        lines = spark.read.load(paths, "text", text_schema, basePath=base_path)
    else:
        lines = create_local_df(spark, [], text_schema)
    prefix = F.substring_index("value", _RECORD_KEY, 1)
    envelope_json = F.concat(prefix, F.lit(_RECORD_KEY + "null}"))
    envelope = F.from_json(
        envelope_json,
        StructType([c for c in schema if c.name not in partition_columns]),
        {"mode": "FAILFAST"},
    )
    record_offset = F.length(prefix) + len(_RECORD_KEY)
    overrides = {name: F.col(name) for name in partition_columns}
    overrides["record"] = F.substr(
        "value", record_offset + 1, F.length("value") - record_offset - 1
    )
    return lines.select(
        *(
            overrides.get(c.name, envelope[c.name]).cast(c.dataType).alias(c.name)
            for c in schema
        )
    )


class JsonLog(Table):
    """An append-only log partitioned by publish `day`. Reads return each `record` as a JSON string."""

    def __init__(self, folder: Folder):
        super().__init__(folder, LOG_COLUMNS, partition_by=["day"])

    def append_enriched(self, df: DataFrame, batch: Batch) -> bool:
        """Append the enriched rows that have a non-null `json` record."""
        derived_columns = {"record": F.col("json"), "day": utc_day("publish_time")}
        return self.append(
            df.filter(F.col("json").isNotNull()).withColumns(derived_columns), batch
        )

    def _write_files(self, df: DataFrame, path: str) -> None:
        lines = df.select(to_json_line(df.drop("record", "day").columns), "day")
        lines.write.options(**_COMPRESSION_OPTIONS).partitionBy("day").text(path)

    def _load(self, paths: list[str], schema: StructType, base_path: str) -> DataFrame:
        return read_lines(self.spark, paths, base_path, schema, ["day"])


class TeamLogs:
    """Enriched records partitioned by day and team: `<root>/day=<day>/team_folder=<team>/`.

    Rewriting a day swaps the whole day partition, which removes the partitions of teams that no longer have rows;
    a dynamic partition overwrite would leave them behind. All new days are first committed together under `_swaps`.
    If a crash interrupts the swap, `read` finds the pending days there and the next write moves them into place.
    Replaced days are also moved under `_swaps`.
    """

    _ENVELOPE = ["message_id", "publish_time", "project_id", "team"]
    _COLUMNS = """
        message_id bigint, publish_time timestamp, project_id string, team string, record string,
        day date, team_folder string
    """

    def __init__(self, folder: Folder):
        self.folder = folder
        self._swaps = folder / "_swaps"

    def replace_days(self, enriched: DataFrame, days: Iterable[str] = ()) -> None:
        """Write rows with `team` and `json` columns, overwriting their day partitions and any others in `days`."""
        lines = enriched.withColumn("record", F.col("json")).select(
            to_json_line(self._ENVELOPE),
            utc_day("publish_time").alias("day"),
            encode_partition_value("team").alias("team_folder"),
        )

        def write_partitions(staging: Folder) -> None:
            # Rebalance so that a small team gets one file per day and a large one is split across tasks.
            writer = lines.hint("rebalance", "day", "team_folder").write.options(
                **_COMPRESSION_OPTIONS
            )
            writer.partitionBy("day", "team_folder").text(staging.path)
            for day in days:
                (staging / f"day={day}").create()

        self._finish_swap()
        swap_id = max(map(int, self._swaps.names("0")), default=0) + 1
        if not (self._swaps / f"{swap_id:012d}").publish(write_partitions):
            raise ConcurrentRewriteError(self.folder.path)
        self._finish_swap()

    def read(self) -> DataFrame:
        """Read all days. Filters on `day` or `team_folder` use partition pruning."""
        spark = self.folder.spark
        schema = to_struct_type(self._COLUMNS)
        swap = self._last_swap()
        pending_days = swap.names("day=")
        days_by_base_path = {
            swap.path: pending_days,
            self.folder.path: sorted({*self.folder.names("day=")} - {*pending_days}),
        }
        dfs = [
            read_lines(
                spark,
                [f"{base_path}/{day}" for day in days],
                base_path,
                schema,
                ["day", "team_folder"],
            )
            for base_path, days in days_by_base_path.items()
        ]
        return union_all(dfs)

    def _last_swap(self) -> Folder:
        return self._swaps / max(self._swaps.names("0"), default="none")

    def _finish_swap(self) -> None:
        swap = self._last_swap()
        for day in swap.names("day="):
            if (self.folder / day).exists():
                (self.folder / day).move_to(swap / "_replaced" / day)
            (swap / day).move_to(self.folder / day)
